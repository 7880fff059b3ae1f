-- Rows before, removed and after per table when the requested accounts are erased.
WITH erased AS (SELECT DISTINCT account_id FROM deletion_requests)
SELECT 'accounts' AS table_name, count(*)::BIGINT AS rows_before,
       (count(*) FILTER (WHERE account_id IN (SELECT account_id FROM erased)))::BIGINT AS rows_removed,
       (count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM erased)))::BIGINT AS rows_after
FROM accounts
UNION ALL
SELECT 'deals', count(*), count(*) FILTER (WHERE account_id IN (SELECT account_id FROM erased)),
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM erased)) FROM deals
UNION ALL
SELECT 'usage_snapshots', count(*), count(*) FILTER (WHERE account_id IN (SELECT account_id FROM erased)),
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM erased)) FROM usage_snapshots
