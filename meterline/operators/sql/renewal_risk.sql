-- Churn risk at renewal of each live contract from the tier churn rate and pre-renewal utilisation.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
w AS (
    SELECT round(json_extract(doc, '$.expansion_rules.readiness_index_weights.seat_utilization')::DOUBLE * 100)::HUGEINT AS ws,
           round(json_extract(doc, '$.expansion_rules.readiness_index_weights.api_utilization')::DOUBLE * 100)::HUGEINT AS wa,
           round(json_extract(doc, '$.expansion_rules.readiness_index_weights.storage_utilization')::DOUBLE * 100)::HUGEINT AS wg,
           json_extract(doc, '$.expansion_rules.readiness_index_weights.seat_utilization')::DOUBLE AS fs,
           json_extract(doc, '$.expansion_rules.readiness_index_weights.api_utilization')::DOUBLE AS fa,
           json_extract(doc, '$.expansion_rules.readiness_index_weights.storage_utilization')::DOUBLE AS fg
    FROM r
),
card AS (
    SELECT t.key AS contract_tier,
           json_extract(t.value, '$.rank')::INTEGER AS tier_rank,
           json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS list_price,
           json_extract(t.value, '$.entitlements.included_seats')::INTEGER AS included_seats,
           json_extract(t.value, '$.entitlements.included_api_calls')::HUGEINT AS pool_api,
           (json_extract(t.value, '$.entitlements.included_storage_gb')::DECIMAL(12,2) * 100)::HUGEINT AS pool_gb100,
           round(coalesce(json_extract(r.doc, '$.expansion_rules.capacity_threshold_pct')::DOUBLE, 0.85) * 10000)::HUGEINT AS t10000
    FROM r, json_each(r.doc, '$.tiers') AS t
),
d AS (SELECT max(recorded_date) AS d FROM usage_snapshots),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id, recorded_date ORDER BY received_at DESC, metric_id DESC) AS rn
        FROM usage_snapshots) WHERE rn = 1
),
live AS (
    SELECT account_id, sum(contracted_seats) AS seats, sum(realized_price) AS acv,
           avg(CASE WHEN list_price <> 0 THEN (list_price - realized_price)::DOUBLE / list_price::DOUBLE END) AS avg_discount,
           min(contract_end_date) AS next_renewal_date
    FROM deals, d
    WHERE deal_stage = 'closed_won' AND contract_start_date <= d.d AND contract_end_date > d.d
    GROUP BY account_id
),
acc AS (SELECT DISTINCT account_id, company_name, region, current_tier, account_status FROM accounts),
scored AS (
    SELECT c.account_id, c.recorded_date, a.current_tier AS contract_tier, c.active_seats, l.seats::BIGINT AS contracted_seats,
           c.active_seats::DOUBLE / l.seats AS seat_util,
           c.api_calls_count::DOUBLE / k.pool_api AS api_util,
           c.storage_gb::DOUBLE * 100 / k.pool_gb100 AS storage_util,
           w.fs * c.active_seats::DOUBLE / l.seats + w.fa * c.api_calls_count::DOUBLE / k.pool_api
               + w.fg * c.storage_gb::DOUBLE * 100 / k.pool_gb100 AS score,
           -- exact test of score >= threshold: weights in hundredths, threshold in ten-thousandths
           (w.ws * c.active_seats * k.pool_api * k.pool_gb100 + w.wa * c.api_calls_count * l.seats * k.pool_gb100
               + w.wg * (c.storage_gb * 100)::HUGEINT * l.seats * k.pool_api) * 100
               >= k.t10000 * l.seats * k.pool_api * k.pool_gb100 AS over_t,
           (w.ws * c.active_seats * k.pool_api * k.pool_gb100 + w.wa * c.api_calls_count * l.seats * k.pool_gb100
               + w.wg * (c.storage_gb * 100)::HUGEINT * l.seats * k.pool_api) * 100
               >= 10500 * l.seats * k.pool_api * k.pool_gb100 AS over_105,
           k.tier_rank, k.included_seats, k.list_price
    FROM cur c
    JOIN acc a ON a.account_id = c.account_id AND a.account_status = 'active'
    JOIN card k ON k.contract_tier = a.current_tier
    JOIN live l ON l.account_id = c.account_id AND l.seats > 0
    CROSS JOIN w
),
trend AS (
    SELECT *,
           row_number() OVER (PARTITION BY account_id ORDER BY recorded_date DESC) AS recency_rank,
           lag(score, 1) OVER (PARTITION BY account_id ORDER BY recorded_date) AS score_prev,
           lag(score, 3) OVER (PARTITION BY account_id ORDER BY recorded_date) AS score_3_back,
           lag(over_t, 1) OVER (PARTITION BY account_id ORDER BY recorded_date) AS prev_over,
           count(*) OVER (PARTITION BY account_id) AS months_observed
    FROM scored
),
churn AS (
    SELECT t.key AS contract_tier, json_extract(t.value, '$.annual_churn_rate')::DOUBLE AS churn_rate,
           json_extract(t.value, '$.rank')::INTEGER AS rank
    FROM r, json_each(r.doc, '$.tiers') AS t
),
contracts AS (
    SELECT x.*, ch.churn_rate, ch.rank, (date_trunc('month', x.contract_end_date) - INTERVAL 1 DAY)::DATE AS target
    FROM deals x JOIN churn ch USING (contract_tier), d
    WHERE x.deal_stage = 'closed_won' AND x.contract_start_date <= d.d AND x.contract_end_date > d.d
),
latest AS (
    SELECT account_id, score, over_105 FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY recorded_date DESC) AS latest_rn FROM scored)
    WHERE latest_rn = 1
),
u AS (
    SELECT c.*, CASE WHEN c.target > d.d THEN lt.score ELSE s.score END AS u,
           CASE WHEN c.target > d.d THEN lt.over_105 ELSE s.over_105 END AS u_over
    FROM contracts c CROSS JOIN d
    LEFT JOIN scored s ON s.account_id = c.account_id AND s.recorded_date = c.target
    LEFT JOIN latest lt ON lt.account_id = c.account_id
)
SELECT transaction_id, account_id, contract_end_date, u AS utilisation,
       CASE WHEN u IS NOT NULL THEN churn_rate * least(greatest(1.85 - 1.15 * u, 0.30), 2.6) END AS hazard,
       CASE WHEN u IS NOT NULL THEN 1 - pow(1 - least(0.95, churn_rate * least(greatest(1.85 - 1.15 * u, 0.30), 2.6)), contract_term_months / 12.0) END AS renewal_risk
FROM u
