-- Tier, status and churn date derived from won contracts, against the customer master.
WITH d AS (SELECT max(recorded_date) AS d FROM usage_snapshots),
c AS (
    SELECT account_id,
           arg_max(contract_tier, (contract_start_date, close_date, transaction_id)) AS derived_tier,
           max(contract_end_date) AS last_end
    FROM deals WHERE deal_stage = 'closed_won' AND contract_start_date IS NOT NULL AND contract_end_date IS NOT NULL
    GROUP BY account_id
),
m AS (SELECT DISTINCT account_id, current_tier, coalesce(account_status, 'active') AS status, churn_date FROM accounts)
SELECT c.account_id, c.derived_tier,
       CASE WHEN c.last_end <= d.d THEN 'churned' ELSE 'active' END AS derived_status,
       CASE WHEN c.last_end <= d.d THEN c.last_end END AS derived_churn_date,
       coalesce(m.account_id IS NOT NULL
                AND m.current_tier = c.derived_tier
                AND m.status = CASE WHEN c.last_end <= d.d THEN 'churned' ELSE 'active' END
                AND m.churn_date IS NOT DISTINCT FROM CASE WHEN c.last_end <= d.d THEN c.last_end END, false) AS matches_master
FROM c CROSS JOIN d LEFT JOIN m ON m.account_id = c.account_id
