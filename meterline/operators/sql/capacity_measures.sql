-- Seat capacity by current tier at the latest usage date.
WITH card AS (
    SELECT t.key AS tier, json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS price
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
    SELECT account_id, sum(contracted_seats) AS seats FROM deals, d
    WHERE deal_stage = 'closed_won' AND contract_start_date <= d.d AND contract_end_date > d.d GROUP BY account_id
),
per AS (
    SELECT coalesce(c.account_id, l.account_id) AS account_id, coalesce(c.active_seats, 0) AS used, coalesce(l.seats, 0) AS live
    FROM cur c FULL JOIN live l ON c.account_id = l.account_id
),
acc AS (SELECT DISTINCT account_id, current_tier FROM accounts),
x AS (
    SELECT a.current_tier, p.used, p.live, greatest(p.used - p.live, 0) * k.price AS value
    FROM per p LEFT JOIN acc a USING (account_id) LEFT JOIN card k ON k.tier = a.current_tier
)
SELECT current_tier, (SELECT d FROM d) AS as_of_date,
       sum(used)::BIGINT AS active_seats, sum(live)::BIGINT AS contracted_seats,
       sum(used)::DOUBLE / nullif(sum(live), 0) AS seat_utilisation,
       greatest(sum(used) - sum(live), 0)::BIGINT AS seats_over_contract,
       coalesce(sum(value) FILTER (WHERE value > 0), 0)::DECIMAL(24,2) AS expansion_opportunity,
       count(*) FILTER (WHERE live > 0 AND used > live)::BIGINT AS accounts_over_capacity
FROM x GROUP BY current_tier
