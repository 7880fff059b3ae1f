-- The four CSV exports: column header and rows written, every stored row included.
SELECT 'accounts' AS table_name,
       'account_id,company_name,industry,region,employee_count,signup_date,current_tier,account_status,churn_date' AS header,
       (SELECT count(*) FROM accounts)::BIGINT AS rows_written
UNION ALL
SELECT 'tier_entitlements',
       'contract_tier,tier_rank,annual_list_price_per_seat,annual_cost_per_seat,included_seats,included_api_calls,included_storage_gb,elasticity_coefficient,test_list_uplift_pct,capacity_threshold_pct',
       (SELECT count(*) FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers'))
UNION ALL
SELECT 'usage', 'account_id,recorded_date,active_seats,api_calls_count,storage_gb', (SELECT count(*) FROM usage_snapshots)
UNION ALL
SELECT 'deals',
       'account_id,deal_id,contract_tier,deal_type,deal_stage,pricing_variant,contracted_seats,list_price,realized_price,unit_cost,win_probability,contract_term_months,contract_start_date,contract_end_date,close_date',
       (SELECT count(*) FROM deals)
