-- Renewal rates of accounts that first bought at control and at test prices, per tier of that first deal.
WITH d AS (SELECT max(recorded_date) AS d FROM usage_snapshots),
arm AS (
    SELECT account_id, min(pricing_variant) AS arm FROM deals WHERE pricing_variant IN ('control', 'test')
    GROUP BY 1 HAVING count(DISTINCT pricing_variant) = 1
),
w AS (SELECT * FROM deals WHERE deal_stage = 'closed_won'),
f AS (
    SELECT DISTINCT ON (account_id) account_id, arm, contract_tier, close_date
    FROM w JOIN arm USING (account_id) WHERE pricing_variant = arm ORDER BY account_id, close_date, transaction_id
),
u AS (
    SELECT f.*, (SELECT max(contract_end_date) FROM w WHERE w.account_id = f.account_id AND contract_start_date <= f.close_date AND contract_end_date > f.close_date) AS due
    FROM f
),
r AS (
    SELECT u.*, coalesce(due <= d.d, false) AS is_due,
           EXISTS (SELECT 1 FROM w WHERE w.account_id = u.account_id AND contract_start_date <= due AND contract_end_date > due) AS renewed
    FROM u, d
),
g AS (
    SELECT contract_tier, count(*) FILTER (WHERE arm = 'control') AS control_accounts, count(*) FILTER (WHERE arm = 'test') AS test_accounts,
           count(*) FILTER (WHERE arm = 'control' AND is_due) AS n, count(*) FILTER (WHERE arm = 'test' AND is_due) AS m,
           avg(renewed::INTEGER) FILTER (WHERE arm = 'control' AND is_due) AS c, avg(renewed::INTEGER) FILTER (WHERE arm = 'test' AND is_due) AS t
    FROM r GROUP BY 1
)
SELECT contract_tier, control_accounts, test_accounts, n AS control_due, m AS test_due, c AS control_renewal_rate, t AS test_renewal_rate,
       100 * (t - c) AS gap_pp, 100 * (t - c) - 196 * sqrt(c * (1 - c) / n + t * (1 - t) / m) AS ci_lo,
       100 * (t - c) + 196 * sqrt(c * (1 - c) / n + t * (1 - t) / m) AS ci_hi
FROM g
