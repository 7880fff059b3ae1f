-- MRR of each account at each month end of its spine, from the deals live at that month end.
-- Deal MRR is annual value / 12 rounded half up to cents, computed in integer cents.
WITH rep AS (SELECT date_trunc('month', max(recorded_date))::DATE AS m FROM usage_snapshots),
acc AS (SELECT DISTINCT account_id, date_trunc('month', signup_date)::DATE AS c FROM accounts),
spine AS (
    SELECT account_id, strftime(c, '%Y-%m') AS cohort_month, g::DATE AS month_start, last_day(g::DATE) AS month_end,
           ((year(g) - year(c)) * 12 + month(g) - month(c))::INTEGER AS month_index
    FROM acc, rep, generate_series(c, m, INTERVAL 1 MONTH) AS t(g)
    WHERE c <= m
),
deal_mrr AS (
    SELECT account_id, contract_start_date, contract_end_date,
           CASE WHEN cents >= 0 THEN (cents + 6) // 12 ELSE -((-cents + 6) // 12) END AS mrr_cents
    FROM (SELECT *, (realized_price * 100)::BIGINT AS cents FROM deals WHERE deal_stage = 'closed_won')
)
SELECT s.account_id, s.month_start, s.cohort_month, s.month_index,
       (coalesce(sum(d.mrr_cents), 0)::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS mrr
FROM spine s
LEFT JOIN deal_mrr d
  ON d.account_id = s.account_id AND d.contract_start_date <= s.month_end AND d.contract_end_date > s.month_end
GROUP BY s.account_id, s.month_start, s.cohort_month, s.month_index
