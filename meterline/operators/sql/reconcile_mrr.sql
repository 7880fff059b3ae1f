-- Three derivations of MRR at the latest usage date: cohort roll-up, rounded deal MRR, ACV / 12.
WITH d AS (SELECT max(recorded_date) AS d FROM usage_snapshots),
acc AS (SELECT DISTINCT account_id, signup_date FROM accounts),
deal_mrr AS (
    SELECT x.*, sign(x.realized_price) * ((2 * abs((x.realized_price * 100)::HUGEINT) + 12) // 24) AS mrr_cents
    FROM deals x, d WHERE x.deal_stage = 'closed_won' AND x.contract_start_date <= d.d AND x.contract_end_date > d.d
)
SELECT (SELECT d FROM d) AS as_of_date,
       (coalesce(sum(m.mrr_cents) FILTER (WHERE a.account_id IS NOT NULL
            AND date_trunc('month', a.signup_date) <= date_trunc('month', (SELECT d FROM d))), 0)::DECIMAL(38,0) * 0.01)::DECIMAL(24,2) AS cohort_mrr,
       (coalesce(sum(m.mrr_cents), 0)::DECIMAL(38,0) * 0.01)::DECIMAL(24,2) AS ledger_mrr,
       coalesce(sum(m.realized_price), 0)::DOUBLE / 12 AS acv_mrr
FROM deal_mrr m LEFT JOIN acc a USING (account_id)
