-- Every ledger rule each deal row breaks; a rule is broken only when it is false.
SELECT transaction_id, 'known_tier' AS rule FROM deals WHERE NOT (contract_tier IN ('Starter', 'Growth', 'Enterprise'))
UNION ALL SELECT transaction_id, 'known_type' FROM deals WHERE NOT (deal_type IN ('new_business', 'expansion', 'renewal', 'upgrade'))
UNION ALL SELECT transaction_id, 'known_stage' FROM deals WHERE NOT (deal_stage IN ('closed_won', 'closed_lost', 'open'))
UNION ALL SELECT transaction_id, 'known_variant' FROM deals WHERE NOT (pricing_variant IN ('control', 'test', 'not_in_test'))
UNION ALL SELECT transaction_id, 'seats_positive' FROM deals WHERE NOT (contracted_seats > 0)
UNION ALL SELECT transaction_id, 'prices' FROM deals WHERE NOT (list_price > 0 AND realized_price > 0 AND unit_cost >= 0)
UNION ALL SELECT transaction_id, 'discount' FROM deals WHERE NOT (realized_price <= list_price)
UNION ALL SELECT transaction_id, 'probability' FROM deals WHERE NOT (win_probability >= 0 AND win_probability <= 1)
UNION ALL SELECT transaction_id, 'term' FROM deals WHERE NOT (contract_term_months BETWEEN 1 AND 60)
UNION ALL SELECT transaction_id, 'contract' FROM deals
    WHERE (deal_stage = 'closed_won' AND (contract_start_date IS NULL OR contract_end_date IS NULL))
       OR (deal_stage <> 'closed_won' AND (contract_start_date IS NOT NULL OR contract_end_date IS NOT NULL))
UNION ALL SELECT transaction_id, 'window' FROM deals WHERE NOT (contract_end_date > contract_start_date)
UNION ALL SELECT transaction_id, 'settled' FROM deals
    WHERE (deal_stage = 'closed_won' AND NOT (win_probability = 1)) OR (deal_stage = 'closed_lost' AND NOT (win_probability = 0))
