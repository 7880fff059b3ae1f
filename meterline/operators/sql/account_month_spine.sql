-- Account x month rows from the signup month to the month of the latest usage date.
WITH rep AS (SELECT date_trunc('month', max(recorded_date))::DATE AS m FROM usage_snapshots),
acc AS (SELECT DISTINCT account_id, date_trunc('month', signup_date)::DATE AS c FROM accounts)
SELECT account_id,
       strftime(c, '%Y-%m') AS cohort_month,
       g::DATE AS month_start,
       last_day(g::DATE) AS month_end,
       ((year(g) - year(c)) * 12 + month(g) - month(c))::INTEGER AS month_index
FROM acc, rep, generate_series(c, m, INTERVAL 1 MONTH) AS t(g)
WHERE c <= m
