-- Current readings, without those dated after the account's churn date.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, recorded_date ORDER BY received_at DESC, metric_id DESC) AS rn
        FROM usage_snapshots)
    WHERE rn = 1
)
SELECT c.metric_id, c.account_id, c.recorded_date, c.active_seats, c.api_calls_count, c.storage_gb
FROM cur c LEFT JOIN (SELECT DISTINCT account_id, churn_date FROM accounts) a USING (account_id)
WHERE a.churn_date IS NULL OR c.recorded_date <= a.churn_date
