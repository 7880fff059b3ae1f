-- Every customer-master rule each distinct account row breaks; NULL passes.
WITH a AS (SELECT DISTINCT * FROM accounts)
SELECT account_id, 'employees_positive' AS rule FROM a WHERE NOT (employee_count > 0)
UNION SELECT account_id, 'known_tier' FROM a WHERE NOT (current_tier IN ('Starter', 'Growth', 'Enterprise'))
UNION SELECT account_id, 'known_status' FROM a WHERE NOT (account_status IN ('active', 'churned'))
UNION SELECT account_id, 'churn_pair' FROM a WHERE NOT ((account_status = 'churned') = (churn_date IS NOT NULL))
UNION SELECT account_id, 'churn_order' FROM a WHERE NOT (churn_date >= signup_date)
