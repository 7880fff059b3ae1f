-- Stratified and pooled test-minus-control win-rate gap per tier, in percentage points.
WITH rows AS (
    SELECT * FROM deals
    WHERE pricing_variant IN ('control', 'test') AND contract_tier IN ('Starter', 'Growth', 'Enterprise')
), cells AS (
    SELECT contract_tier, deal_type, pricing_variant,
           count(*)::DOUBLE AS n,
           (count(*) FILTER (WHERE deal_stage = 'closed_won'))::DOUBLE AS wins,
           coalesce(sum(contracted_seats) FILTER (WHERE deal_stage = 'closed_won'), 0) AS seats
    FROM rows GROUP BY ALL
), paired AS (
    SELECT c.contract_tier, c.deal_type, c.n AS c_n, c.wins AS c_wins, t.n AS t_n, t.wins AS t_wins
    FROM cells c JOIN cells t
      ON c.contract_tier = t.contract_tier AND c.deal_type = t.deal_type
     AND c.pricing_variant = 'control' AND t.pricing_variant = 'test'
    WHERE c.seats > 0 AND t.seats > 0
), strat AS (
    SELECT contract_tier,
           100 * sum(c_n / tot * (t_wins / t_n - c_wins / c_n)) AS stratified_gap_pp
    FROM (SELECT *, sum(c_n) OVER (PARTITION BY contract_tier) AS tot FROM paired)
    GROUP BY contract_tier
), pooled AS (
    SELECT contract_tier,
           100 * ((count(*) FILTER (WHERE pricing_variant = 'test' AND deal_stage = 'closed_won'))::DOUBLE
                  / nullif(count(*) FILTER (WHERE pricing_variant = 'test'), 0)
                - (count(*) FILTER (WHERE pricing_variant = 'control' AND deal_stage = 'closed_won'))::DOUBLE
                  / nullif(count(*) FILTER (WHERE pricing_variant = 'control'), 0)) AS pooled_gap_pp
    FROM rows GROUP BY contract_tier
)
SELECT s.contract_tier, s.stratified_gap_pp, p.pooled_gap_pp
FROM strat s LEFT JOIN pooled p USING (contract_tier)
