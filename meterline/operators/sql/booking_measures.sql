-- Bookings measures by the deal's own tier.
WITH g AS (
    SELECT contract_tier,
           count(*) AS deals,
           count(*) FILTER (WHERE deal_stage = 'closed_won') AS deals_won,
           count(*) FILTER (WHERE deal_stage = 'closed_lost') AS deals_lost,
           count(*) FILTER (WHERE deal_stage = 'open') AS deals_open,
           coalesce(sum(realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0) AS acv,
           coalesce(sum(list_price) FILTER (WHERE deal_stage = 'closed_won'), 0) AS lst,
           coalesce(sum(unit_cost) FILTER (WHERE deal_stage = 'closed_won'), 0) AS cost,
           coalesce(sum(contracted_seats) FILTER (WHERE deal_stage = 'closed_won'), 0) AS seats
    FROM deals GROUP BY contract_tier
), card AS (
    SELECT t.key AS contract_tier, json_extract(t.value, '$.annual_list_price_per_seat')::DOUBLE AS price
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
)
SELECT g.contract_tier,
       deals::BIGINT AS deals, deals_won::BIGINT AS deals_won, deals_lost::BIGINT AS deals_lost, deals_open::BIGINT AS deals_open,
       deals_won::DOUBLE / nullif(deals_won + deals_lost, 0) AS win_rate,
       acv::DECIMAL(24,2) AS booked_acv, lst::DECIMAL(24,2) AS booked_list_value, cost::DECIMAL(24,2) AS cost_to_serve,
       (acv - cost)::DECIMAL(24,2) AS gross_margin,
       coalesce((acv - cost)::DOUBLE / nullif(acv, 0), 0) AS realized_unit_margin,
       seats::BIGINT AS contracted_seats,
       acv::DOUBLE / nullif(seats, 0) AS realized_price_per_seat,
       lst::DOUBLE / nullif(seats, 0) AS list_price_per_seat,
       coalesce((lst - acv)::DOUBLE / nullif(lst, 0), 0) AS discount,
       acv::DOUBLE / nullif(deals_won, 0) AS average_deal_size,
       acv::DOUBLE / nullif(seats, 0) / card.price - 1 AS rate_card_realisation
FROM g LEFT JOIN card USING (contract_tier)
