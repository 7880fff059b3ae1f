-- Accounts and priced overage per priority band of the worklist, with each band's share.
WITH wl AS (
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
cands AS (
    SELECT t.*, t.recorded_date AS as_of_date, t.score - t.score_3_back AS momentum,
           CASE WHEN seat_util >= api_util AND seat_util >= storage_util THEN 'seats'
                WHEN api_util >= storage_util THEN 'api_calls' ELSE 'storage' END AS binding_constraint,
           greatest(t.active_seats - t.contracted_seats, 0)::BIGINT AS seats_over,
           (greatest(t.active_seats - t.contracted_seats, 0) * t.list_price)::DECIMAL(24,2) AS overage_value,
           CASE WHEN t.active_seats > t.included_seats AND nx.contract_tier IS NOT NULL THEN 'UPGRADE to ' || nx.contract_tier
                WHEN t.active_seats > t.contracted_seats THEN 'SEAT EXPANSION'
                WHEN greatest(seat_util, api_util, storage_util) >= 1 THEN 'CAPACITY OVERAGE - ' ||
                     CASE WHEN seat_util >= api_util AND seat_util >= storage_util THEN 'seats'
                          WHEN api_util >= storage_util THEN 'api_calls' ELSE 'storage' END
                ELSE 'PROACTIVE - approaching capacity' END AS action
    FROM trend t LEFT JOIN card nx ON nx.tier_rank = t.tier_rank + 1
    WHERE t.recency_rank = 1 AND t.months_observed >= 4 AND t.over_t AND t.prev_over
),
base AS (
    SELECT c.*, l.acv, l.avg_discount, l.next_renewal_date, a.company_name, a.region
    FROM cands c LEFT JOIN live l USING (account_id) LEFT JOIN acc a USING (account_id)
),
pr AS (
    SELECT *,
           round(100 * (0.50 * percent_rank() OVER (ORDER BY score)
                      + 0.25 * percent_rank() OVER (ORDER BY coalesce(momentum, 0))
                      + 0.25 * percent_rank() OVER (ORDER BY acv)), 1) AS idx
    FROM base
),
ranked AS (
    SELECT *,
           ntile(4) OVER (ORDER BY idx DESC, acv DESC, account_id) AS band,
           rank() OVER (PARTITION BY region ORDER BY idx DESC) AS rank_in_region,
           sum(overage_value) OVER (ORDER BY idx DESC, acv DESC, account_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM pr
)
SELECT account_id, company_name, region, contract_tier, as_of_date, idx AS expansion_readiness_index,
       ['P1 - contact this week', 'P2 - this quarter', 'P3 - monitor', 'P4 - watchlist'][band] AS priority_band,
       rank_in_region::INTEGER AS rank_in_region, binding_constraint,
       round(100 * score, 1) AS utilisation_pct, round(100 * momentum, 1) AS momentum_qoq_pp,
       active_seats, contracted_seats, seats_over AS seats_over_contracted,
       round(acv, 0)::DECIMAL(24,0) AS current_acv, overage_value AS expansion_acv_opportunity,
       round(100 * avg_discount, 1) AS avg_discount_pct, next_renewal_date, action AS recommended_action,
       round(cum, 0)::DECIMAL(24,0) AS cumulative_acv_opportunity
FROM ranked

)
SELECT priority_band, count(*)::BIGINT AS accounts, sum(expansion_acv_opportunity)::DECIMAL(24,2) AS opportunity,
       count(*)::DOUBLE / (SELECT count(*) FROM wl) AS account_share,
       sum(expansion_acv_opportunity)::DOUBLE / nullif((SELECT sum(expansion_acv_opportunity) FROM wl), 0) AS opportunity_share
FROM wl GROUP BY priority_band
