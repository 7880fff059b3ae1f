-- Included seats, API calls and storage by each account's current tier.
WITH card AS (
    SELECT t.key AS contract_tier,
           json_extract(t.value, '$.rank')::SMALLINT AS tier_rank,
           json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS list_price,
           json_extract(t.value, '$.entitlements.included_seats')::INTEGER AS included_seats,
           json_extract(t.value, '$.entitlements.included_api_calls')::BIGINT AS included_api_calls,
           json_extract(t.value, '$.entitlements.included_storage_gb')::DECIMAL(12,2) AS included_storage_gb
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
)
SELECT a.account_id, a.current_tier, k.included_seats, k.included_api_calls, k.included_storage_gb
FROM (SELECT DISTINCT account_id, current_tier FROM accounts) a LEFT JOIN card k ON k.contract_tier = a.current_tier
