-- Headline KPIs against the expected checkpoints, with tolerance 0.0005 below 10 and 1 otherwise.
WITH k AS (
WITH d AS (SELECT max(recorded_date) AS d, last_day(max(recorded_date) - INTERVAL 12 MONTH)::DATE AS b FROM usage_snapshots),
deal_mrr AS (
    SELECT *, CASE WHEN cents >= 0 THEN (cents + 6) // 12 ELSE -((-cents + 6) // 12) END AS mrr_cents
    FROM (SELECT *, (realized_price * 100)::BIGINT AS cents FROM deals)
),
per AS (
    SELECT x.account_id,
           coalesce(sum(mrr_cents) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= d.d AND contract_end_date > d.d), 0) AS now,
           coalesce(sum(mrr_cents) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= d.b AND contract_end_date > d.b), 0) AS prior
    FROM deal_mrr x, d GROUP BY x.account_id
),
book AS (
    SELECT coalesce(sum(realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0) AS acv,
           coalesce(sum(unit_cost) FILTER (WHERE deal_stage = 'closed_won'), 0) AS cost,
           count(*) FILTER (WHERE deal_stage = 'closed_won') AS deals_won,
           coalesce(sum(contracted_seats) FILTER (WHERE deal_stage = 'closed_won'), 0) AS seats,
           coalesce(sum(realized_price * win_probability) FILTER (WHERE deal_stage = 'open'), 0) AS weighted
    FROM deals
)
SELECT acv::DECIMAL(24,2) AS booked_acv,
       coalesce((acv - cost)::DOUBLE / nullif(acv, 0), 0) AS realized_unit_margin,
       ((SELECT sum(now) FROM per)::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS active_mrr,
       (SELECT sum(now) FILTER (WHERE prior > 0)::DOUBLE / sum(prior) FILTER (WHERE prior > 0) FROM per) AS net_revenue_retention,
       weighted::DECIMAL(30,6) AS weighted_pipeline,
       deals_won::BIGINT AS deals_won,
       seats::BIGINT AS contracted_seats
FROM book

),
actual AS (
    SELECT 'booked_acv' AS kpi, booked_acv::DOUBLE AS actual FROM k
    UNION ALL SELECT 'realized_unit_margin', realized_unit_margin FROM k
    UNION ALL SELECT 'active_mrr', active_mrr::DOUBLE FROM k
    UNION ALL SELECT 'net_revenue_retention', net_revenue_retention FROM k
    UNION ALL SELECT 'weighted_pipeline', weighted_pipeline::DOUBLE FROM k
    UNION ALL SELECT 'deals_won', deals_won::DOUBLE FROM k
    UNION ALL SELECT 'contracted_seats', contracted_seats::DOUBLE FROM k
)
SELECT c.kpi, c.expected, a.actual, CASE WHEN c.expected < 10 THEN 0.0005 ELSE 1.0 END AS allowed,
       coalesce(a.actual IS NOT NULL AND abs(a.actual - c.expected) <= CASE WHEN c.expected < 10 THEN 0.0005 ELSE 1.0 END, false) AS passed
FROM kpi_checkpoints c LEFT JOIN actual a USING (kpi)
