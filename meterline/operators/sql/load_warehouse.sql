-- Rows read, accepted and rejected per table by the nightly warehouse load.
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
),
acc AS (SELECT DISTINCT account_id, company_name, industry, region, employee_count, signup_date, current_tier,
               coalesce(account_status, 'active') AS account_status, churn_date FROM accounts),
acc_ok AS (
    SELECT *, coalesce(employee_count > 0, true)
              AND coalesce(current_tier IN ('Starter', 'Growth', 'Enterprise'), true)
              AND coalesce(account_status IN ('active', 'churned'), true)
              AND coalesce((account_status = 'churned') = (churn_date IS NOT NULL), true)
              AND coalesce(churn_date >= signup_date, true)
              AND account_id IS NOT NULL AND company_name IS NOT NULL AND industry IS NOT NULL AND region IS NOT NULL
              AND employee_count IS NOT NULL AND signup_date IS NOT NULL AND current_tier IS NOT NULL
              AND account_status IS NOT NULL AS ok
    FROM acc
),
good AS (SELECT account_id FROM acc_ok GROUP BY account_id HAVING bool_and(ok)),
deal_ok AS (
    SELECT v.transaction_id, len(v.violations) = 0 AND d.account_id IN (SELECT account_id FROM good) AS ok
    FROM (SELECT DISTINCT * FROM deals) d JOIN v USING (transaction_id)
),
u AS (SELECT DISTINCT * FROM usage_snapshots),
cur AS (
    SELECT metric_id FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, recorded_date ORDER BY received_at DESC, metric_id DESC) AS rn FROM u)
    WHERE rn = 1
),
use_ok AS (
    SELECT u.metric_id IN (SELECT metric_id FROM cur)
           AND coalesce(u.active_seats >= 0 AND u.api_calls_count >= 0 AND u.storage_gb >= 0, true)
           AND u.metric_id IS NOT NULL AND u.account_id IS NOT NULL AND u.recorded_date IS NOT NULL
           AND u.active_seats IS NOT NULL AND u.api_calls_count IS NOT NULL AND u.storage_gb IS NOT NULL
           AND u.account_id IN (SELECT account_id FROM good) AS ok
    FROM u
)
SELECT 'accounts' AS table_name, count(*)::BIGINT AS rows_read,
       (count(*) FILTER (WHERE account_id IN (SELECT account_id FROM good)))::BIGINT AS rows_accepted,
       (count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM good)))::BIGINT AS rows_rejected
FROM acc
UNION ALL
SELECT 'deals', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM deal_ok
UNION ALL
SELECT 'usage_snapshots', count(*), count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM use_ok
