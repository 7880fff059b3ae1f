-- Net, gross and logo retention by region against the accounts paying twelve months before the latest usage date.
WITH d AS (SELECT max(recorded_date) AS d, last_day(max(recorded_date) - INTERVAL 12 MONTH)::DATE AS b FROM usage_snapshots),
deal_mrr AS (
    SELECT account_id, deal_stage, contract_start_date, contract_end_date,
           CASE WHEN cents >= 0 THEN (cents + 6) // 12 ELSE -((-cents + 6) // 12) END AS mrr_cents
    FROM (SELECT *, (realized_price * 100)::BIGINT AS cents FROM deals)
),
per AS (
    SELECT x.account_id,
           coalesce(sum(mrr_cents) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= d.d AND contract_end_date > d.d), 0) AS now,
           coalesce(sum(mrr_cents) FILTER (WHERE deal_stage = 'closed_won' AND contract_start_date <= d.b AND contract_end_date > d.b), 0) AS prior
    FROM deal_mrr x, d GROUP BY x.account_id
)
SELECT a.region,
       count(*)::BIGINT AS base_accounts,
       sum(now)::DOUBLE / sum(prior) AS nrr,
       sum(least(now, prior))::DOUBLE / sum(prior) AS grr,
       (count(*) FILTER (WHERE now > 0))::DOUBLE / count(*) AS logo_retention
FROM per LEFT JOIN (SELECT DISTINCT account_id, region FROM accounts) a USING (account_id)
WHERE prior > 0
GROUP BY a.region
