-- Total MRR, customers and signed movements at each month end up to the reporting month, by brute force.
WITH rep AS (SELECT date_trunc('month', max(recorded_date))::DATE AS m FROM usage_snapshots),
lo AS (SELECT date_trunc('month', min(contract_start_date))::DATE AS m FROM deals WHERE deal_stage = 'closed_won'),
months AS (SELECT last_day(g::DATE) AS e, last_day((g - INTERVAL 1 MONTH)::DATE) AS p FROM lo, rep, generate_series(lo.m, rep.m, INTERVAL 1 MONTH) AS t(g)),
dm AS (
    SELECT account_id, contract_start_date AS s, contract_end_date AS x,
           sign(realized_price) * ((2 * abs((realized_price * 100)::HUGEINT) + 12) // 24) AS c
    FROM deals WHERE deal_stage = 'closed_won' AND contract_start_date IS NOT NULL AND contract_end_date IS NOT NULL
),
ids AS (SELECT DISTINCT account_id FROM deals),
per AS (
    SELECT mo.e, i.account_id,
           coalesce(sum(dm.c) FILTER (WHERE dm.s <= mo.e AND dm.x > mo.e), 0) AS now,
           coalesce(sum(dm.c) FILTER (WHERE dm.s <= mo.p AND dm.x > mo.p), 0) AS prior,
           count(dm.c) FILTER (WHERE dm.s <= mo.e AND dm.x > mo.e) AS live
    FROM months mo CROSS JOIN ids i LEFT JOIN dm ON dm.account_id = i.account_id
    GROUP BY mo.e, i.account_id
)
SELECT e AS month_end,
       (sum(now)::DECIMAL(38,0) * 0.01)::DECIMAL(24,2) AS active_mrr,
       (count(*) FILTER (WHERE live > 0))::BIGINT AS active_customers,
       (coalesce(sum(now) FILTER (WHERE prior = 0), 0)::DECIMAL(38,0) * 0.01)::DECIMAL(24,2) AS new_mrr,
       (coalesce(sum(now - prior) FILTER (WHERE now > prior AND prior > 0), 0)::DECIMAL(38,0) * 0.01)::DECIMAL(24,2) AS expansion_mrr,
       (-coalesce(sum(prior - now) FILTER (WHERE now > 0 AND now < prior), 0)::DECIMAL(38,0) * 0.01)::DECIMAL(24,2) AS contraction_mrr,
       (-coalesce(sum(prior) FILTER (WHERE prior > 0 AND now = 0), 0)::DECIMAL(38,0) * 0.01)::DECIMAL(24,2) AS churned_mrr
FROM per GROUP BY e
