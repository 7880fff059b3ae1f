-- The maintained usage fact table: valid current readings of known accounts.
SELECT metric_id, account_id, recorded_date, active_seats, api_calls_count, storage_gb, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, recorded_date ORDER BY received_at DESC, metric_id DESC) AS rn
    FROM usage_snapshots
)
WHERE rn = 1
  AND account_id IS NOT NULL AND recorded_date IS NOT NULL AND active_seats IS NOT NULL
  AND api_calls_count IS NOT NULL AND storage_gb IS NOT NULL
  AND active_seats >= 0 AND api_calls_count >= 0 AND storage_gb >= 0
  AND account_id IN (SELECT account_id FROM accounts)
