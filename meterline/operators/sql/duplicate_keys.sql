-- Key values held by more than one stored row.
SELECT 'accounts.account_id' AS key_name, account_id::VARCHAR AS key_value, count(*)::BIGINT AS row_count FROM accounts GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'accounts.company_name', company_name, count(*) FROM accounts GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'deals.transaction_id', transaction_id::VARCHAR, count(*) FROM deals GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'deals.deal_id', deal_id, count(*) FROM deals GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'usage_snapshots.metric_id', metric_id::VARCHAR, count(*) FROM usage_snapshots GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'usage_snapshots.account_id+recorded_date', account_id::VARCHAR || '|' || strftime(recorded_date, '%Y-%m-%d'), count(*)
    FROM usage_snapshots GROUP BY 2 HAVING count(*) > 1
