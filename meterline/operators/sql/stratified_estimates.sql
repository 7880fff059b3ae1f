-- Post-stratified per-arm estimates per tier, both arms weighted by the control arm's strata.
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
)
SELECT x.contract_tier, x.pricing_variant,
       sum(x.n)::BIGINT AS opportunities,
       sum(x.seats)::BIGINT AS won_seats,
       sum(w.w * x.mean_seats) AS quantity,
       sum(w.v * x.revenue / x.seats) AS price_per_seat,
       sum(w.w * w.w * x.var_seats / x.n) AS quantity_var,
       sum(w.w * x.gm / x.n) AS gm_per_opp,
       sum(w.w * x.revenue / x.n) AS revenue_per_opp,
       sum(w.w * x.wins / x.n) AS win_rate
FROM cells x JOIN weights w ON x.contract_tier = w.contract_tier AND x.deal_type = w.deal_type
GROUP BY x.contract_tier, x.pricing_variant
