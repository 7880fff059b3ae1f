-- Accounts per signup month.
SELECT strftime(date_trunc('month', signup_date), '%Y-%m') AS cohort_month,
       count(DISTINCT account_id)::BIGINT AS cohort_accounts
FROM accounts
GROUP BY 1
