-- Every ledger row with the sorted names of all rules it breaks.
WITH known AS (SELECT DISTINCT account_id FROM accounts),
refs AS (SELECT deal_id, count(*) AS n FROM deals GROUP BY deal_id),
v AS (
    SELECT d.transaction_id, list_sort(list_distinct(list_filter([
        CASE WHEN d.transaction_id IS NULL OR d.account_id IS NULL OR d.deal_id IS NULL OR d.contract_tier IS NULL OR d.deal_type IS NULL
                  OR d.deal_stage IS NULL OR d.pricing_variant IS NULL OR d.contracted_seats IS NULL OR d.list_price IS NULL
                  OR d.realized_price IS NULL OR d.unit_cost IS NULL OR d.win_probability IS NULL OR d.contract_term_months IS NULL
                  OR d.close_date IS NULL THEN 'required_null' END,
        CASE WHEN k.account_id IS NULL THEN 'orphan_account' END,
        CASE WHEN r.n > 1 THEN 'duplicate_deal_id' END,
        CASE WHEN NOT (d.contract_tier IN ('Starter', 'Growth', 'Enterprise')) THEN 'known_tier' END,
        CASE WHEN NOT (d.deal_type IN ('new_business', 'expansion', 'renewal', 'upgrade')) THEN 'known_type' END,
        CASE WHEN NOT (d.deal_stage IN ('closed_won', 'closed_lost', 'open')) THEN 'known_stage' END,
        CASE WHEN NOT (d.pricing_variant IN ('control', 'test', 'not_in_test')) THEN 'known_variant' END,
        CASE WHEN NOT (d.contracted_seats > 0) THEN 'seats_positive' END,
        CASE WHEN NOT (d.list_price > 0 AND d.realized_price > 0 AND d.unit_cost >= 0) THEN 'prices' END,
        CASE WHEN NOT (d.realized_price <= d.list_price) THEN 'discount' END,
        CASE WHEN NOT (d.win_probability >= 0 AND d.win_probability <= 1) THEN 'probability' END,
        CASE WHEN NOT (d.contract_term_months BETWEEN 1 AND 60) THEN 'term' END,
        CASE WHEN (d.deal_stage = 'closed_won' AND (d.contract_start_date IS NULL OR d.contract_end_date IS NULL))
               OR (d.deal_stage <> 'closed_won' AND (d.contract_start_date IS NOT NULL OR d.contract_end_date IS NOT NULL)) THEN 'contract' END,
        CASE WHEN NOT (d.contract_end_date > d.contract_start_date) THEN 'window' END,
        CASE WHEN (d.deal_stage = 'closed_won' AND NOT (d.win_probability = 1))
               OR (d.deal_stage = 'closed_lost' AND NOT (d.win_probability = 0)) THEN 'settled' END
    ], lambda x: x IS NOT NULL))) AS violations
    FROM deals d LEFT JOIN known k ON k.account_id = d.account_id LEFT JOIN refs r ON r.deal_id = d.deal_id
)
SELECT transaction_id, len(violations) = 0 AS accepted, violations FROM v
