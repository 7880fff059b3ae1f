-- Won deals priced more than 35% away from the tier's list price per seat.
WITH card AS (
    SELECT t.key AS contract_tier,
           json_extract(t.value, '$.rank')::SMALLINT AS tier_rank,
           json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS list_price,
           json_extract(t.value, '$.entitlements.included_seats')::INTEGER AS included_seats,
           json_extract(t.value, '$.entitlements.included_api_calls')::BIGINT AS included_api_calls,
           json_extract(t.value, '$.entitlements.included_storage_gb')::DECIMAL(12,2) AS included_storage_gb
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
)
SELECT d.transaction_id, d.deal_id, d.contract_tier,
       d.realized_price::DOUBLE / d.contracted_seats AS realized_price_per_seat,
       c.list_price::DOUBLE AS rate_card_price,
       d.realized_price::DOUBLE / d.contracted_seats / c.list_price::DOUBLE - 1 AS deviation
FROM deals d JOIN card c USING (contract_tier)
WHERE d.deal_stage = 'closed_won' AND d.contracted_seats > 0
  AND abs(d.realized_price::DOUBLE / d.contracted_seats / c.list_price::DOUBLE - 1) > 0.35
