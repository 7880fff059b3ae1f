-- Per tier, deal type and arm of the price test: counts, won seats, revenue, margin, seat mean and variance.
SELECT contract_tier, deal_type, pricing_variant,
       count(*)::BIGINT AS opportunities,
       count(*) FILTER (WHERE deal_stage = 'closed_won')::BIGINT AS wins,
       coalesce(sum(contracted_seats) FILTER (WHERE deal_stage = 'closed_won'), 0)::BIGINT AS won_seats,
       coalesce(sum(realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0)::DECIMAL(24,2) AS revenue,
       coalesce(sum(realized_price - unit_cost) FILTER (WHERE deal_stage = 'closed_won'), 0)::DECIMAL(24,2) AS gross_margin,
       avg(CASE WHEN deal_stage = 'closed_won' THEN contracted_seats ELSE 0 END)::DOUBLE AS mean_seats,
       coalesce(var_samp(CASE WHEN deal_stage = 'closed_won' THEN contracted_seats ELSE 0 END), 0)::DOUBLE AS var_seats
FROM deals
WHERE pricing_variant IN ('control', 'test') AND contract_tier IN ('Starter', 'Growth', 'Enterprise')
GROUP BY contract_tier, deal_type, pricing_variant
