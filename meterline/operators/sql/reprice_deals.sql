-- Control deals repriced on the test price card, computed in exact decimals and rounded half up to cents.
WITH card AS (
    SELECT t.key AS contract_tier,
           json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS price,
           json_extract(t.value, '$.elasticity_coefficient')::DECIMAL(6,3) AS e,
           json_extract(t.value, '$.test_list_uplift_pct')::DECIMAL(6,4) AS up,
           json_extract(t.value, '$.discount.control_mean_pct')::DECIMAL(6,4) AS dc,
           json_extract(t.value, '$.discount.test_mean_pct')::DECIMAL(6,4) AS dt,
           json_extract(t.value, '$.discount.cap_pct')::DECIMAL(6,4) AS cap
    FROM (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1) r, json_each(r.doc, '$.tiers') AS t
),
x AS (
    SELECT d.transaction_id, d.contracted_seats, d.unit_cost, k.price, k.up, least(greatest(k.dt, 0), k.cap) AS disc,
           greatest(round(d.contracted_seats * (1 + k.e * ((1 + k.up) * (1 - k.dt) / (1 - k.dc) - 1)), 0), 1)::INTEGER AS new_seats
    FROM deals d JOIN card k USING (contract_tier)
    WHERE d.pricing_variant = 'control' AND d.contracted_seats > 0
)
SELECT transaction_id, new_seats,
       round(new_seats * price * (1 + up), 2)::DECIMAL(14,2) AS new_list_price,
       round(new_seats * price * (1 + up) * (1 - disc), 2)::DECIMAL(14,2) AS new_realized_price,
       round(new_seats * unit_cost / contracted_seats, 2)::DECIMAL(14,2) AS new_unit_cost
FROM x
