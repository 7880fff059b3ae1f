-- NULLs in required columns of accounts, deals and usage, one row per table, row id and column.
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'account_id' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'company_name' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE company_name IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'industry' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE industry IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'region' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE region IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'employee_count' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE employee_count IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'signup_date' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE signup_date IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'current_tier' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE current_tier IS NULL
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, account_id::BIGINT AS row_id, 'account_status' AS column_name FROM (SELECT DISTINCT * FROM accounts) WHERE account_status IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'transaction_id' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE transaction_id IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'account_id' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'deal_id' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE deal_id IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'contract_tier' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE contract_tier IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'deal_type' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE deal_type IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'deal_stage' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE deal_stage IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'pricing_variant' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE pricing_variant IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'contracted_seats' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE contracted_seats IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'list_price' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE list_price IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'realized_price' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE realized_price IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'unit_cost' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE unit_cost IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'win_probability' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE win_probability IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'contract_term_months' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE contract_term_months IS NULL
UNION ALL
SELECT DISTINCT 'deals' AS table_name, transaction_id::BIGINT AS row_id, 'close_date' AS column_name FROM (SELECT DISTINCT * FROM deals) WHERE close_date IS NULL
UNION ALL
SELECT DISTINCT 'usage_snapshots' AS table_name, metric_id::BIGINT AS row_id, 'metric_id' AS column_name FROM (SELECT DISTINCT * FROM usage_snapshots) WHERE metric_id IS NULL
UNION ALL
SELECT DISTINCT 'usage_snapshots' AS table_name, metric_id::BIGINT AS row_id, 'account_id' AS column_name FROM (SELECT DISTINCT * FROM usage_snapshots) WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'usage_snapshots' AS table_name, metric_id::BIGINT AS row_id, 'recorded_date' AS column_name FROM (SELECT DISTINCT * FROM usage_snapshots) WHERE recorded_date IS NULL
UNION ALL
SELECT DISTINCT 'usage_snapshots' AS table_name, metric_id::BIGINT AS row_id, 'active_seats' AS column_name FROM (SELECT DISTINCT * FROM usage_snapshots) WHERE active_seats IS NULL
UNION ALL
SELECT DISTINCT 'usage_snapshots' AS table_name, metric_id::BIGINT AS row_id, 'api_calls_count' AS column_name FROM (SELECT DISTINCT * FROM usage_snapshots) WHERE api_calls_count IS NULL
UNION ALL
SELECT DISTINCT 'usage_snapshots' AS table_name, metric_id::BIGINT AS row_id, 'storage_gb' AS column_name FROM (SELECT DISTINCT * FROM usage_snapshots) WHERE storage_gb IS NULL
