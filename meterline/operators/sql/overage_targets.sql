-- Accounts using more seats than contracted at the latest usage date, priced at the current tier's list price.
WITH card AS (
    SELECT t.key AS contract_tier,
           json_extract(t.value, '$.rank')::SMALLINT AS tier_rank,
           json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS list_price,
           json_extract(t.value, '$.entitlements.included_seats')::INTEGER AS included_seats,
           json_extract(t.value, '$.entitlements.included_api_calls')::BIGINT AS included_api_calls,
           json_extract(t.value, '$.entitlements.included_storage_gb')::DECIMAL(12,2) AS included_storage_gb
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
),
d AS (SELECT max(recorded_date) AS d FROM usage_snapshots),
cur AS (
    SELECT account_id, active_seats FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, recorded_date ORDER BY received_at DESC, metric_id DESC) AS rn
        FROM usage_snapshots) u, d
    WHERE rn = 1 AND u.recorded_date = d.d
),
live AS (
    SELECT account_id, sum(contracted_seats) AS live_seats FROM deals, d
    WHERE deal_stage = 'closed_won' AND contract_start_date <= d.d AND contract_end_date > d.d GROUP BY account_id
),
per AS (
    SELECT coalesce(c.account_id, l.account_id) AS account_id, coalesce(c.active_seats, 0) AS used, coalesce(l.live_seats, 0) AS live
    FROM cur c FULL JOIN live l ON c.account_id = l.account_id
)
SELECT p.account_id, a.region, a.current_tier, p.used::BIGINT AS used_seats, p.live::BIGINT AS live_seats,
       greatest(p.used - p.live, 0)::BIGINT AS overage_seats,
       (greatest(p.used - p.live, 0) * k.list_price)::DECIMAL(24,2) AS overage_value
FROM per p JOIN (SELECT DISTINCT account_id, region, current_tier FROM accounts) a USING (account_id)
JOIN card k ON k.contract_tier = a.current_tier
WHERE greatest(p.used - p.live, 0) * k.list_price > 0
