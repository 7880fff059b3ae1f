-- Distinct customer-master rows with a missing status read as active.
SELECT DISTINCT account_id, company_name, industry, region, employee_count, signup_date, current_tier,
       coalesce(account_status, 'active') AS account_status, churn_date
FROM accounts
