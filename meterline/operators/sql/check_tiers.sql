-- Rate-card rules broken by each rulebook tier.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
t AS (
    SELECT k.key AS contract_tier,
           json_extract(k.value, '$.annual_list_price_per_seat')::DOUBLE AS price,
           json_extract(k.value, '$.annual_cost_to_serve_per_seat')::DOUBLE AS cost,
           coalesce(json_extract(r.doc, '$.expansion_rules.capacity_threshold_pct')::DOUBLE, 0.85) AS threshold,
           json_extract(k.value, '$.entitlements.included_seats')::DOUBLE AS seats,
           json_extract(k.value, '$.entitlements.included_api_calls')::DOUBLE AS api,
           json_extract(k.value, '$.entitlements.included_storage_gb')::DOUBLE AS gb
    FROM r, json_each(r.doc, '$.tiers') AS k
)
SELECT contract_tier, 'known_name' AS rule FROM t WHERE NOT (contract_tier IN ('Starter', 'Growth', 'Enterprise'))
UNION ALL SELECT contract_tier, 'prices' FROM t WHERE NOT (price > 0 AND cost >= 0)
UNION ALL SELECT contract_tier, 'capacity' FROM t WHERE NOT (threshold > 0 AND threshold <= 1)
UNION ALL SELECT contract_tier, 'entitlements' FROM t WHERE NOT (seats > 0 AND api > 0 AND gb > 0)
