-- Won deals by deal tier and, separately, by account region.
WITH won AS (
    SELECT d.*, a.region
    FROM deals d LEFT JOIN (SELECT DISTINCT account_id, region FROM accounts) a USING (account_id)
    WHERE d.deal_stage = 'closed_won'
), g AS (
    SELECT 'contract_tier' AS dimension, contract_tier AS value, * EXCLUDE (contract_tier, region) FROM won
    UNION ALL
    SELECT 'region' AS dimension, region AS value, * EXCLUDE (contract_tier, region) FROM won
)
SELECT dimension, value,
       count(*)::BIGINT AS won_deals,
       sum(realized_price)::DECIMAL(24,2) AS booked_acv,
       sum(realized_price - unit_cost)::DECIMAL(24,2) AS gross_margin,
       sum(realized_price)::DOUBLE / nullif(sum(contracted_seats), 0) AS price_per_seat,
       (sum(list_price) - sum(realized_price))::DOUBLE / nullif(sum(list_price), 0) AS discount
FROM g GROUP BY dimension, value
