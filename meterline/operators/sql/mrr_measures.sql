-- Point-in-time recurring revenue by region at the latest usage date, in integer cents.
WITH d AS (SELECT max(recorded_date) AS d, last_day(max(recorded_date) - INTERVAL 1 MONTH)::DATE AS p FROM usage_snapshots),
deal_mrr AS (
    SELECT account_id, deal_stage, contract_start_date, contract_end_date,
           CASE WHEN cents >= 0 THEN (cents + 6) // 12 ELSE -((-cents + 6) // 12) END AS mrr_cents
    FROM (SELECT *, (realized_price * 100)::BIGINT AS cents FROM deals)
),
per AS (
    SELECT x.account_id,
           coalesce(sum(mrr_cents) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= d.d AND contract_end_date > d.d), 0) AS now,
           coalesce(sum(mrr_cents) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= d.p AND contract_end_date > d.p), 0) AS prior,
           count(*) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= d.d AND contract_end_date > d.d) AS live_now
    FROM deal_mrr x, d GROUP BY x.account_id
),
g AS (
    SELECT a.region,
           sum(now) AS now, count(*) FILTER (WHERE live_now > 0) AS customers, sum(prior) AS prior,
           coalesce(sum(now) FILTER (WHERE prior = 0), 0) AS new_mrr,
           coalesce(sum(now - prior) FILTER (WHERE now > prior AND prior > 0), 0) AS expansion_mrr,
           -coalesce(sum(prior - now) FILTER (WHERE now > 0 AND now < prior), 0) AS contraction_mrr,
           -coalesce(sum(prior) FILTER (WHERE prior > 0 AND now = 0), 0) AS churned_mrr
    FROM per LEFT JOIN (SELECT DISTINCT account_id, region FROM accounts) a USING (account_id)
    GROUP BY a.region
)
SELECT region,
       (now::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS active_mrr,
       (now::DECIMAL(24,0) * 0.12)::DECIMAL(24,2) AS active_arr,
       customers::BIGINT AS active_customers,
       now::DOUBLE / 100 / nullif(customers, 0) AS arpa,
       (prior::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS prior_mrr,
       ((now - prior)::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS net_change,
       (new_mrr::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS new_mrr,
       (expansion_mrr::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS expansion_mrr,
       (contraction_mrr::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS contraction_mrr,
       (churned_mrr::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS churned_mrr
FROM g
