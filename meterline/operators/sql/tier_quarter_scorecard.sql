-- Bookings, price-test volume, MRR and retention per tier and quarter, in integer cents, with portfolio rows.
WITH u AS (SELECT max(recorded_date) AS d FROM usage_snapshots),
q AS (
    SELECT s::DATE AS s, least(last_day(s + INTERVAL 2 MONTH), u.d)::DATE AS d
    FROM u, (SELECT min(close_date) AS first FROM deals),
         unnest(generate_series(date_trunc('quarter', first)::TIMESTAMP, date_trunc('quarter', u.d)::TIMESTAMP, INTERVAL 3 MONTH)) AS x(s)
),
days AS (SELECT *, last_day(d - INTERVAL 12 MONTH)::DATE AS b FROM q),
l AS (
    SELECT *, CASE WHEN cents >= 0 THEN (cents + 6) // 12 ELSE -((-cents + 6) // 12) END AS mrr
    FROM (SELECT *, contract_tier AS tier, (realized_price * 100)::BIGINT AS cents FROM deals
          UNION ALL SELECT *, 'PORTFOLIO', (realized_price * 100)::BIGINT FROM deals)
),
grid AS (SELECT * FROM days, (SELECT DISTINCT tier FROM l)),
book AS (
    SELECT date_trunc('quarter', close_date)::DATE AS s, tier,
           count(*) FILTER (WHERE deal_stage = 'closed_won') AS won,
           count(*) FILTER (WHERE deal_stage = 'closed_lost') AS lost,
           sum(realized_price) FILTER (WHERE deal_stage = 'closed_won') AS acv,
           count(*) FILTER (WHERE pricing_variant IN ('control', 'test')) AS opps
    FROM l GROUP BY ALL
),
per AS (
    SELECT s, tier, account_id,
           coalesce(sum(mrr) FILTER (WHERE contract_start_date <= d AND contract_end_date > d), 0) AS now,
           coalesce(sum(mrr) FILTER (WHERE contract_start_date <= b AND contract_end_date > b), 0) AS prior,
           count(*) FILTER (WHERE contract_start_date <= d AND contract_end_date > d) AS live
    FROM l, days WHERE deal_stage = 'closed_won' GROUP BY ALL
),
rev AS (
    SELECT s, tier, sum(now) AS mrr, count(*) FILTER (WHERE live > 0) AS customers,
           sum(now) FILTER (WHERE prior > 0) AS kept, sum(least(now, prior)) FILTER (WHERE prior > 0) AS capped,
           sum(prior) FILTER (WHERE prior > 0) AS base,
           count(*) FILTER (WHERE prior > 0 AND now > 0) AS stayed, count(*) FILTER (WHERE prior > 0) AS accounts
    FROM per GROUP BY ALL
)
SELECT 'Q' || quarter(g.s) || ' ' || year(g.s) AS quarter, g.tier AS contract_tier, g.d AS as_of_date,
       coalesce(won, 0)::BIGINT AS deals_won, coalesce(acv, 0)::DECIMAL(24,2) AS booked_acv,
       won::DOUBLE / nullif(won + lost, 0) AS win_rate, coalesce(opps, 0)::BIGINT AS experiment_opportunities,
       (coalesce(mrr, 0)::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS active_mrr, coalesce(customers, 0)::BIGINT AS active_customers,
       kept::DOUBLE / base AS nrr, capped::DOUBLE / base AS grr, stayed::DOUBLE / nullif(accounts, 0) AS logo_retention
FROM grid g
LEFT JOIN book ON book.s = g.s AND book.tier IS NOT DISTINCT FROM g.tier
LEFT JOIN rev ON rev.s = g.s AND rev.tier IS NOT DISTINCT FROM g.tier
