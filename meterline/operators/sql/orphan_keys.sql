-- Usage and deals pointing to no account, and deals whose tier is not on the rate card.
WITH card AS (
    SELECT t.key AS contract_tier,
           json_extract(t.value, '$.rank')::SMALLINT AS tier_rank,
           json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS list_price,
           json_extract(t.value, '$.entitlements.included_seats')::INTEGER AS included_seats,
           json_extract(t.value, '$.entitlements.included_api_calls')::BIGINT AS included_api_calls,
           json_extract(t.value, '$.entitlements.included_storage_gb')::DECIMAL(12,2) AS included_storage_gb
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
)
SELECT 'usage_account' AS relation, account_id::VARCHAR AS key_value, count(*)::BIGINT AS row_count
FROM usage_snapshots WHERE account_id NOT IN (SELECT account_id FROM accounts) GROUP BY 2
UNION ALL
SELECT 'deal_account', account_id::VARCHAR, count(*) FROM deals WHERE account_id NOT IN (SELECT account_id FROM accounts) GROUP BY 2
UNION ALL
SELECT 'deal_tier', contract_tier, count(*) FROM deals WHERE contract_tier NOT IN (SELECT contract_tier FROM card) GROUP BY 2
