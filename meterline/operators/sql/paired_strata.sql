-- Arms side by side per tier and deal type, strata with won seats in both arms, control weights.
WITH cells AS (
    SELECT contract_tier, deal_type, pricing_variant,
           count(*) AS n,
           count(*) FILTER (WHERE deal_stage = 'closed_won') AS wins,
           coalesce(sum(contracted_seats) FILTER (WHERE deal_stage = 'closed_won'), 0) AS seats,
           coalesce(sum(realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0) AS revenue,
           coalesce(sum(realized_price - unit_cost) FILTER (WHERE deal_stage = 'closed_won'), 0) AS gm,
           avg(CASE WHEN deal_stage = 'closed_won' THEN contracted_seats ELSE 0 END)::DOUBLE AS mean_seats,
           coalesce(var_samp(CASE WHEN deal_stage = 'closed_won' THEN contracted_seats ELSE 0 END), 0)::DOUBLE AS var_seats
    FROM deals
    WHERE pricing_variant IN ('control', 'test') AND contract_tier IN ('Starter', 'Growth', 'Enterprise')
    GROUP BY ALL
), p AS (
    SELECT c.contract_tier, c.deal_type,
           c.n AS control_opportunities, t.n AS test_opportunities,
           c.seats AS control_won_seats, t.seats AS test_won_seats,
           c.revenue AS control_revenue, t.revenue AS test_revenue,
           c.gm AS control_gross_margin, t.gm AS test_gross_margin,
           c.wins AS control_wins, t.wins AS test_wins,
           c.mean_seats AS control_mean_seats, t.mean_seats AS test_mean_seats,
           c.var_seats AS control_var_seats, t.var_seats AS test_var_seats
    FROM cells c JOIN cells t
      ON c.contract_tier = t.contract_tier AND c.deal_type = t.deal_type
     AND c.pricing_variant = 'control' AND t.pricing_variant = 'test'
    WHERE c.seats > 0 AND t.seats > 0
)
SELECT contract_tier, deal_type,
       control_opportunities::BIGINT AS control_opportunities, test_opportunities::BIGINT AS test_opportunities,
       control_won_seats::BIGINT AS control_won_seats, test_won_seats::BIGINT AS test_won_seats,
       control_revenue::DECIMAL(24,2) AS control_revenue, test_revenue::DECIMAL(24,2) AS test_revenue,
       control_gross_margin::DECIMAL(24,2) AS control_gross_margin, test_gross_margin::DECIMAL(24,2) AS test_gross_margin,
       control_wins::BIGINT AS control_wins, test_wins::BIGINT AS test_wins,
       control_mean_seats, test_mean_seats, control_var_seats, test_var_seats,
       control_opportunities::DOUBLE / sum(control_opportunities) OVER (PARTITION BY contract_tier) AS exposure_weight,
       control_won_seats::DOUBLE / sum(control_won_seats) OVER (PARTITION BY contract_tier) AS seat_weight
FROM p
