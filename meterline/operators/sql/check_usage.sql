-- Usage readings with negative seats, API calls or storage.
SELECT DISTINCT metric_id, 'non_negative' AS rule
FROM (SELECT DISTINCT * FROM usage_snapshots)
WHERE NOT (active_seats >= 0 AND api_calls_count >= 0 AND storage_gb >= 0)
