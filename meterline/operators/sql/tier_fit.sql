-- Accounts whose headcount falls outside their current tier's employee band.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
card AS (
    SELECT t.key AS tier, json_extract(t.value, '$.rank')::INTEGER AS rank,
           json_extract(r.doc, '$.segmentation.employee_bands.' || t.key || '.min')::BIGINT AS lo,
           json_extract(r.doc, '$.segmentation.employee_bands.' || t.key || '.max')::BIGINT AS hi
    FROM r, json_each(r.doc, '$.tiers') AS t
),
a AS (SELECT DISTINCT account_id, current_tier, employee_count FROM accounts),
f AS (
    SELECT a.account_id, a.current_tier, own.rank AS own_rank, b.tier AS band_tier, b.rank AS band_rank
    FROM a JOIN card own ON own.tier = a.current_tier
    LEFT JOIN card b ON a.employee_count BETWEEN b.lo AND b.hi
)
SELECT current_tier, count(*)::BIGINT AS accounts,
       count(*) FILTER (WHERE band_tier IS NULL OR band_tier <> current_tier)::BIGINT AS mismatched,
       (count(*) FILTER (WHERE band_tier IS NULL OR band_tier <> current_tier))::DOUBLE / count(*) AS mismatch_rate,
       count(*) FILTER (WHERE band_rank < own_rank)::BIGINT AS below_band,
       count(*) FILTER (WHERE band_rank > own_rank)::BIGINT AS above_band
FROM f GROUP BY current_tier
