-- Designed price and quantity change of the test beside the observed stratified changes.
WITH cells AS (
    SELECT contract_tier, deal_type, pricing_variant,
           count(*)::DOUBLE AS n,
           (count(*) FILTER (WHERE deal_stage = 'closed_won'))::DOUBLE AS wins,
           coalesce(sum(contracted_seats) FILTER (WHERE deal_stage = 'closed_won'), 0)::DOUBLE AS seats,
           coalesce(sum(realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0)::DOUBLE AS revenue,
           coalesce(sum(realized_price - unit_cost) FILTER (WHERE deal_stage = 'closed_won'), 0)::DOUBLE AS gm,
           avg(CASE WHEN deal_stage = 'closed_won' THEN contracted_seats ELSE 0 END)::DOUBLE AS mean_seats,
           coalesce(var_samp(CASE WHEN deal_stage = 'closed_won' THEN contracted_seats ELSE 0 END), 0)::DOUBLE AS var_seats
    FROM deals
    WHERE pricing_variant IN ('control', 'test') AND contract_tier IN ('Starter', 'Growth', 'Enterprise')
    GROUP BY ALL
), paired AS (
    SELECT c.contract_tier, c.deal_type, c.n AS c_n, c.seats AS c_seats
    FROM cells c JOIN cells t
      ON c.contract_tier = t.contract_tier AND c.deal_type = t.deal_type
     AND c.pricing_variant = 'control' AND t.pricing_variant = 'test'
    WHERE c.seats > 0 AND t.seats > 0
), weights AS (
    SELECT contract_tier, deal_type,
           c_n / sum(c_n) OVER (PARTITION BY contract_tier) AS w,
           c_seats / sum(c_seats) OVER (PARTITION BY contract_tier) AS v
    FROM paired
), est AS (
    SELECT x.contract_tier, x.pricing_variant,
           sum(x.n) AS opps, sum(x.seats) AS seats,
           sum(w.w * x.mean_seats) AS q,
           sum(w.v * x.revenue / x.seats) AS p,
           sum(w.w * w.w * x.var_seats / x.n) AS qvar,
           sum(w.w * x.gm / x.n) AS gm,
           sum(w.w * x.revenue / x.n) AS rev,
           sum(w.w * x.wins / x.n) AS win
    FROM cells x JOIN weights w ON x.contract_tier = w.contract_tier AND x.deal_type = w.deal_type
    GROUP BY x.contract_tier, x.pricing_variant
), wide AS (
    SELECT c.contract_tier, c.opps AS c_opps, t.opps AS t_opps, c.seats AS c_seats, t.seats AS t_seats,
           c.q AS cq, t.q AS tq, c.p AS cp, t.p AS tp, c.qvar AS cv, t.qvar AS tv,
           c.gm AS cgm, t.gm AS tgm, c.rev AS crev, t.rev AS trev, c.win AS cwin, t.win AS twin,
           t.p / c.p - 1 AS pc, t.q / c.q - 1 AS qc,
           exp(ln(t.q / c.q) - 1.96 * sqrt(t.qvar / (t.q * t.q) + c.qvar / (c.q * c.q))) - 1 AS qlo,
           exp(ln(t.q / c.q) + 1.96 * sqrt(t.qvar / (t.q * t.q) + c.qvar / (c.q * c.q))) - 1 AS qhi
    FROM est c JOIN est t ON c.contract_tier = t.contract_tier AND c.pricing_variant = 'control' AND t.pricing_variant = 'test'
), card AS (
    SELECT t.key AS contract_tier, json_extract(t.value, '$.rank')::INTEGER AS tier_rank,
           json_extract(t.value, '$.elasticity_coefficient')::DECIMAL(6,3)::DOUBLE AS design
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
),
design AS (
    SELECT t.key AS contract_tier,
           json_extract(t.value, '$.elasticity_coefficient')::DECIMAL(6,3)::DOUBLE AS e,
           (1 + json_extract(t.value, '$.test_list_uplift_pct')::DECIMAL(6,4)::DOUBLE)
             * (1 - json_extract(t.value, '$.discount.test_mean_pct')::DECIMAL(6,4)::DOUBLE)
             / (1 - json_extract(t.value, '$.discount.control_mean_pct')::DECIMAL(6,4)::DOUBLE) - 1 AS dp
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
)
SELECT d.contract_tier, d.e AS design_elasticity, d.dp AS expected_price_change, d.e * d.dp AS expected_quantity_change,
       w.pc AS observed_price_change, w.qc AS observed_quantity_change, w.qc / nullif(w.pc, 0) AS observed_elasticity
FROM design d LEFT JOIN wide w USING (contract_tier)
