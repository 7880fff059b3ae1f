-- Row counts per table, distinct and churned accounts, ledger rows per stage.
SELECT 'rows.accounts' AS metric, count(*)::BIGINT AS value FROM accounts
UNION ALL SELECT 'accounts.distinct', count(DISTINCT account_id) FROM accounts
UNION ALL SELECT 'accounts.churned', count(DISTINCT account_id) FILTER (WHERE account_status = 'churned') FROM accounts
UNION ALL SELECT 'rows.deals', count(*) FROM deals
UNION ALL SELECT 'rows.usage_snapshots', count(*) FROM usage_snapshots
UNION ALL SELECT 'deals.stage.' || deal_stage, count(*) FROM deals GROUP BY deal_stage
