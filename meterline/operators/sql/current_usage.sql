-- The valid reading per account and month end: latest received, ties to the highest metric id.
SELECT metric_id, account_id, recorded_date, active_seats, api_calls_count, storage_gb, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, recorded_date ORDER BY received_at DESC, metric_id DESC) AS rn
    FROM usage_snapshots
)
WHERE rn = 1
