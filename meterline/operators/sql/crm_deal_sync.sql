-- The ledger after syncing every change of the feed, whatever the batching.
WITH sm AS (SELECT crm_stage, deal_stage FROM stage_map),
ch AS (SELECT DISTINCT ON (change_id) * FROM deal_changes ORDER BY change_id),
n AS (
    SELECT c.change_id, c.deal_id, c.account_id, m.deal_stage, c.deal_type, c.contract_tier, c.pricing_variant, c.contracted_seats,
           c.list_price, c.realized_price, c.unit_cost,
           (CASE WHEN m.deal_stage = 'closed_won' THEN 1 WHEN m.deal_stage = 'closed_lost' THEN 0 ELSE c.win_probability END)::DECIMAL(5,4) AS win_probability,
           c.contract_term_months,
           CASE WHEN m.deal_stage = 'closed_won' THEN c.contract_start_date END AS contract_start_date,
           CASE WHEN m.deal_stage = 'closed_won' THEN c.contract_end_date END AS contract_end_date,
           c.close_date, c.modified_at
    FROM ch c
    LEFT JOIN sm m ON m.crm_stage = lower(regexp_replace(regexp_replace(c.crm_stage, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
),
v AS (
    SELECT n.*, list_sort(list_distinct(list_filter([
        CASE WHEN deal_stage IS NULL THEN 'unknown_stage' END,
        CASE WHEN deal_id IS NULL OR account_id IS NULL OR deal_stage IS NULL OR deal_type IS NULL OR contract_tier IS NULL
                  OR pricing_variant IS NULL OR contracted_seats IS NULL OR list_price IS NULL OR realized_price IS NULL
                  OR unit_cost IS NULL OR win_probability IS NULL OR contract_term_months IS NULL OR close_date IS NULL
             THEN 'required_null' END,
        CASE WHEN NOT (contract_tier IN ('Starter', 'Growth', 'Enterprise')) THEN 'known_tier' END,
        CASE WHEN NOT (deal_type IN ('new_business', 'expansion', 'renewal', 'upgrade')) THEN 'known_type' END,
        CASE WHEN NOT (deal_stage IN ('closed_won', 'closed_lost', 'open')) THEN 'known_stage' END,
        CASE WHEN NOT (pricing_variant IN ('control', 'test', 'not_in_test')) THEN 'known_variant' END,
        CASE WHEN NOT (contracted_seats > 0) THEN 'seats_positive' END,
        CASE WHEN NOT (list_price > 0 AND realized_price > 0 AND unit_cost >= 0) THEN 'prices' END,
        CASE WHEN NOT (realized_price <= list_price) THEN 'discount' END,
        CASE WHEN NOT (win_probability >= 0 AND win_probability <= 1) THEN 'probability' END,
        CASE WHEN NOT (contract_term_months BETWEEN 1 AND 60) THEN 'term' END,
        CASE WHEN (deal_stage = 'closed_won' AND (contract_start_date IS NULL OR contract_end_date IS NULL))
               OR (deal_stage <> 'closed_won' AND (contract_start_date IS NOT NULL OR contract_end_date IS NOT NULL)) THEN 'contract' END,
        CASE WHEN NOT (contract_end_date > contract_start_date) THEN 'window' END,
        CASE WHEN (deal_stage = 'closed_won' AND NOT (win_probability = 1)) OR (deal_stage = 'closed_lost' AND NOT (win_probability = 0)) THEN 'settled' END
    ], lambda x: x IS NOT NULL))) AS violations
    FROM n
),
led AS (
    SELECT deal_id, max(transaction_id) AS txn FROM deals GROUP BY deal_id
),
cand AS (
    SELECT d.deal_id, d.account_id, d.contract_tier, d.deal_type, d.deal_stage, d.pricing_variant, d.contracted_seats,
           d.list_price, d.realized_price, d.unit_cost, d.win_probability, d.contract_term_months,
           d.contract_start_date, d.contract_end_date, d.close_date,
           0 AS src, NULL::TIMESTAMP AS m, NULL::BIGINT AS cid
    FROM deals d JOIN led ON led.deal_id = d.deal_id AND led.txn = d.transaction_id
    UNION ALL
    SELECT deal_id, account_id, contract_tier, deal_type, deal_stage, pricing_variant, contracted_seats,
           list_price, realized_price, unit_cost, win_probability, contract_term_months,
           contract_start_date, contract_end_date, close_date,
           1, modified_at, change_id
    FROM v WHERE len(violations) = 0
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY deal_id
        ORDER BY (deal_stage IN ('closed_won', 'closed_lost')) DESC, src DESC, m DESC NULLS LAST, cid DESC NULLS LAST) AS rn
    FROM cand
)
SELECT r.deal_id, led.txn AS transaction_id, r.account_id, r.contract_tier, r.deal_type, r.deal_stage, r.pricing_variant,
       r.contracted_seats, r.list_price, r.realized_price, r.unit_cost, r.win_probability, r.contract_term_months,
       r.contract_start_date, r.contract_end_date, r.close_date, r.cid AS last_change_id,
       ((sign(r.realized_price) * ((2 * abs((r.realized_price * 100)::HUGEINT) + 12) // 24))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS mrr
FROM ranked r LEFT JOIN led USING (deal_id)
WHERE rn = 1
