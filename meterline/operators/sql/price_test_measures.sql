-- The price-test family by account region; tiers pooled, strata are deal types.
WITH acc AS (SELECT DISTINCT account_id, region FROM accounts),
rows AS (
    SELECT d.*, a.region FROM deals d LEFT JOIN acc a USING (account_id)
    WHERE d.pricing_variant IN ('control', 'test') AND d.contract_tier IN ('Starter', 'Growth', 'Enterprise')
),
cells AS (
    SELECT region, deal_type, pricing_variant,
           count(*)::DOUBLE AS n,
           coalesce(sum(contracted_seats) FILTER (WHERE deal_stage = 'closed_won'), 0)::DOUBLE AS seats,
           coalesce(sum(realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0)::DOUBLE AS revenue,
           coalesce(sum(realized_price - unit_cost) FILTER (WHERE deal_stage = 'closed_won'), 0)::DOUBLE AS gm,
           avg(CASE WHEN deal_stage = 'closed_won' THEN contracted_seats ELSE 0 END)::DOUBLE AS mean_seats
    FROM rows GROUP BY ALL
),
paired AS (
    SELECT c.region, c.deal_type, c.n AS c_n, c.seats AS c_seats
    FROM cells c JOIN cells t
      ON c.region IS NOT DISTINCT FROM t.region AND c.deal_type = t.deal_type
     AND c.pricing_variant = 'control' AND t.pricing_variant = 'test'
    WHERE c.seats > 0 AND t.seats > 0
),
weights AS (
    SELECT region, deal_type, c_n / sum(c_n) OVER (PARTITION BY region) AS w, c_seats / sum(c_seats) OVER (PARTITION BY region) AS v
    FROM paired
),
est AS (
    SELECT x.region, x.pricing_variant, sum(w.w * x.mean_seats) AS q, sum(w.v * x.revenue / x.seats) AS p, sum(w.w * x.gm / x.n) AS gm
    FROM cells x JOIN weights w ON x.region IS NOT DISTINCT FROM w.region AND x.deal_type = w.deal_type
    GROUP BY x.region, x.pricing_variant
),
strat AS (
    SELECT c.region, t.p / c.p - 1 AS pc, t.q / c.q - 1 AS qc, t.gm AS tgm
    FROM est c JOIN est t ON c.region IS NOT DISTINCT FROM t.region AND c.pricing_variant = 'control' AND t.pricing_variant = 'test'
),
pooled AS (
    SELECT region,
           count(*) FILTER (WHERE pricing_variant = 'control') AS c_opps, count(*) FILTER (WHERE pricing_variant = 'test') AS t_opps,
           count(*) FILTER (WHERE pricing_variant = 'control' AND deal_stage = 'closed_won') AS c_won,
           count(*) FILTER (WHERE pricing_variant = 'test' AND deal_stage = 'closed_won') AS t_won,
           coalesce(sum(contracted_seats) FILTER (WHERE pricing_variant = 'control' AND deal_stage = 'closed_won'), 0) AS c_seats,
           coalesce(sum(contracted_seats) FILTER (WHERE pricing_variant = 'test' AND deal_stage = 'closed_won'), 0) AS t_seats,
           coalesce(sum(realized_price) FILTER (WHERE pricing_variant = 'control' AND deal_stage = 'closed_won'), 0) AS c_acv,
           coalesce(sum(realized_price) FILTER (WHERE pricing_variant = 'test' AND deal_stage = 'closed_won'), 0) AS t_acv,
           coalesce(sum(realized_price - unit_cost) FILTER (WHERE pricing_variant = 'control' AND deal_stage = 'closed_won'), 0) AS c_gm,
           coalesce(sum(realized_price - unit_cost) FILTER (WHERE pricing_variant = 'test' AND deal_stage = 'closed_won'), 0) AS t_gm
    FROM rows GROUP BY region
),
groups AS (SELECT region FROM acc UNION SELECT region FROM rows),
x AS (
    SELECT g.region,
           coalesce(p.c_opps, 0) AS c_opps, coalesce(p.t_opps, 0) AS t_opps, coalesce(p.c_won, 0) AS c_won, coalesce(p.t_won, 0) AS t_won,
           coalesce(p.c_seats, 0) AS c_seats, coalesce(p.t_seats, 0) AS t_seats,
           coalesce(p.c_acv, 0) AS c_acv, coalesce(p.t_acv, 0) AS t_acv, coalesce(p.c_gm, 0) AS c_gm, coalesce(p.t_gm, 0) AS t_gm,
           s.pc, s.qc, s.tgm
    FROM groups g LEFT JOIN pooled p ON p.region IS NOT DISTINCT FROM g.region LEFT JOIN strat s ON s.region IS NOT DISTINCT FROM g.region
)
SELECT region,
       c_opps::BIGINT AS control_opps, t_opps::BIGINT AS test_opps, c_won::BIGINT AS control_won, t_won::BIGINT AS test_won,
       c_seats::BIGINT AS control_seats, t_seats::BIGINT AS test_seats,
       c_acv::DECIMAL(24,2) AS control_acv, t_acv::DECIMAL(24,2) AS test_acv, c_gm::DECIMAL(24,2) AS control_gm, t_gm::DECIMAL(24,2) AS test_gm,
       c_acv::DOUBLE / nullif(c_seats, 0) AS control_price_per_seat, t_acv::DOUBLE / nullif(t_seats, 0) AS test_price_per_seat,
       c_gm::DOUBLE / nullif(c_opps, 0) AS control_gm_per_opp, tgm AS test_gm_per_opp,
       pc AS price_change, qc AS quantity_change, qc / nullif(pc, 0) AS elasticity,
       tgm / nullif(c_gm::DOUBLE / nullif(c_opps, 0), 0) - 1 AS gm_uplift,
       100 * (t_won::DOUBLE / nullif(t_opps, 0) - c_won::DOUBLE / nullif(c_opps, 0)) AS win_rate_gap_pp,
       CASE WHEN tgm / nullif(c_gm::DOUBLE / nullif(c_opps, 0), 0) IS NULL THEN 'No experiment data in context'
            WHEN tgm / nullif(c_gm::DOUBLE / nullif(c_opps, 0), 0) - 1 < 0 THEN 'REJECT - margin dilutive'
            WHEN tgm / nullif(c_gm::DOUBLE / nullif(c_opps, 0), 0) - 1 >= 0.05 THEN 'ADOPT'
            ELSE 'ADOPT - marginal' END AS verdict
FROM x
