-- The six derived economics columns of every ledger row, rounded half away from zero to their scales.
-- Money is taken in integer cents and each ratio is rounded with integer arithmetic, so no
-- binary floating point touches a rounding boundary.
WITH c AS (
    SELECT transaction_id,
           (list_price * 100)::HUGEINT AS l, (realized_price * 100)::HUGEINT AS r, (unit_cost * 100)::HUGEINT AS k,
           contracted_seats::HUGEINT AS s
    FROM deals
), q AS (
    -- n / d rounded half away from zero, as an integer count of units of the target scale
    SELECT transaction_id, l, r, k, s,
           CASE WHEN l <> 0 THEN sign((l - r) * l) * ((2 * abs((l - r) * 1000000) + abs(l)) // (2 * abs(l))) END AS disc,
           CASE WHEN r <> 0 THEN sign((r - k) * r) * ((2 * abs((r - k) * 1000000) + abs(r)) // (2 * abs(r))) END AS gmp,
           CASE WHEN s <> 0 THEN sign(r * s) * ((2 * abs(r * 100) + abs(s)) // (2 * abs(s))) END AS rps,
           CASE WHEN s <> 0 THEN sign(l * s) * ((2 * abs(l * 100) + abs(s)) // (2 * abs(s))) END AS lps,
           sign(r) * ((2 * abs(r) + 12) // 24) AS mrr
    FROM c
)
SELECT transaction_id,
       CASE WHEN abs(disc) < 1000000000 THEN (disc::DECIMAL(38,0) * 0.000001)::DECIMAL(9,6) END AS discount_pct,
       ((r - k)::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS gross_margin,
       CASE WHEN abs(gmp) < 1000000000 THEN (gmp::DECIMAL(38,0) * 0.000001)::DECIMAL(9,6) END AS gross_margin_pct,
       (rps::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS realized_price_per_seat,
       (lps::DECIMAL(38,0) * 0.0001)::DECIMAL(14,4) AS list_price_per_seat,
       (mrr::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS mrr
FROM q
