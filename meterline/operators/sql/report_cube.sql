-- Each period, level and group by itself: bookings that close in it, revenue and retention at its reporting date, in cents.
WITH u AS (SELECT max(recorded_date) AS d, (SELECT min(close_date) FROM deals) AS f FROM usage_snapshots),
p AS (
    SELECT strftime(s, '%Y-%m') AS period, s::DATE AS s, (s + INTERVAL 1 MONTH)::DATE AS e
    FROM u, unnest(generate_series(date_trunc('month', f)::TIMESTAMP, d::TIMESTAMP, INTERVAL 1 MONTH)) AS x(s)
    UNION ALL SELECT 'Q' || quarter(s) || ' ' || year(s), s::DATE, (s + INTERVAL 3 MONTH)::DATE
    FROM u, unnest(generate_series(date_trunc('quarter', f)::TIMESTAMP, d::TIMESTAMP, INTERVAL 3 MONTH)) AS x(s)
    UNION ALL SELECT year(s)::VARCHAR, s::DATE, (s + INTERVAL 12 MONTH)::DATE
    FROM u, unnest(generate_series(date_trunc('year', f)::TIMESTAMP, d::TIMESTAMP, INTERVAL 12 MONTH)) AS x(s)
),
q AS (SELECT period, s, e, least(e - 1, d)::DATE AS d, last_day(least(e - 1, d)::DATE - INTERVAL 12 MONTH)::DATE AS b FROM p, u),
a AS (SELECT account_id, any_value(region) AS region, any_value(industry) AS industry FROM accounts GROUP BY 1),
l AS (
    SELECT deals.*, v.level, CASE WHEN v.r THEN region END AS region, CASE WHEN v.i THEN industry END AS industry,
           CASE WHEN realized_price >= 0 THEN ((realized_price * 100)::BIGINT + 6) // 12 ELSE -((-(realized_price * 100)::BIGINT + 6) // 12) END AS mrr
    FROM deals LEFT JOIN a USING (account_id),
         (VALUES ('total', false, false), ('region', true, false), ('industry', false, true), ('region_industry', true, true)) AS v(level, r, i)
),
x AS (
    SELECT period, any_value(q.d) AS d, level, region, industry, account_id,
           count(*) FILTER (WHERE deal_stage = 'closed_won' AND close_date >= s AND close_date < e) AS won,
           sum(realized_price) FILTER (WHERE deal_stage = 'closed_won' AND close_date >= s AND close_date < e) AS acv,
           count(*) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= q.d AND contract_end_date > q.d) AS live,
           coalesce(sum(mrr) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= q.d AND contract_end_date > q.d), 0) AS now,
           coalesce(sum(mrr) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= b AND contract_end_date > b), 0) AS prior
    FROM l, q GROUP BY period, level, region, industry, account_id
)
SELECT period, level, region, industry, any_value(d) AS as_of_date, sum(won)::BIGINT AS deals_won, coalesce(sum(acv), 0)::DECIMAL(24,2) AS booked_acv,
       (sum(now)::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS active_mrr, count(*) FILTER (WHERE live > 0) AS active_customers,
       sum(now) FILTER (WHERE prior > 0)::DOUBLE / sum(prior) FILTER (WHERE prior > 0) AS nrr,
       sum(least(now, prior)) FILTER (WHERE prior > 0)::DOUBLE / sum(prior) FILTER (WHERE prior > 0) AS grr,
       count(*) FILTER (WHERE prior > 0 AND now > 0)::DOUBLE / nullif(count(*) FILTER (WHERE prior > 0), 0) AS logo_retention
FROM x GROUP BY period, level, region, industry
