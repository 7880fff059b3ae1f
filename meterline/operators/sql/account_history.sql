-- Dated runs of equal tier, seats and MRR per account, from every boundary day of its contracts.
WITH c AS (
    SELECT *, CASE WHEN cents >= 0 THEN (cents + 6) // 12 ELSE -((-cents + 6) // 12) END AS m
    FROM (SELECT *, (realized_price * 100)::BIGINT AS cents FROM deals)
    WHERE deal_stage = 'closed_won' AND contract_start_date < contract_end_date
),
b AS (SELECT account_id, contract_start_date AS day FROM c UNION SELECT account_id, contract_end_date FROM c),
s AS (
    SELECT b.account_id, b.day, count(c.account_id) AS n, coalesce(sum(contracted_seats), 0)::BIGINT AS seats, coalesce(sum(m), 0) AS m,
           first(contract_tier ORDER BY contract_start_date DESC, close_date DESC NULLS LAST, transaction_id DESC) AS tier
    FROM b LEFT JOIN c ON c.account_id = b.account_id AND contract_start_date <= day AND contract_end_date > day
    GROUP BY ALL
),
l AS (SELECT *, lag({'n': n > 0, 'a': seats, 'b': m, 'c': tier}) OVER (PARTITION BY account_id ORDER BY day) AS before FROM s),
r AS (
    SELECT *, lead(day) OVER (PARTITION BY account_id ORDER BY day) AS until
    FROM l WHERE before IS DISTINCT FROM {'n': n > 0, 'a': seats, 'b': m, 'c': tier}
)
SELECT account_id, day AS valid_from, until AS valid_to, tier AS contract_tier, seats AS contracted_seats,
       (m::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS mrr
FROM r WHERE n > 0
