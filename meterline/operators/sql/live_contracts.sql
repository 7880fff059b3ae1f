-- Per account, the contracts live at the latest usage date.
WITH d AS (SELECT max(recorded_date) AS as_of_date FROM usage_snapshots)
SELECT account_id, d.as_of_date,
       sum(realized_price)::DECIMAL(24,2) AS current_acv,
       sum(contracted_seats)::BIGINT AS contracted_seats,
       avg(CASE WHEN list_price <> 0 THEN (list_price - realized_price)::DOUBLE / list_price::DOUBLE END) AS avg_discount,
       min(contract_end_date) AS next_renewal_date
FROM deals, d
WHERE deal_stage = 'closed_won' AND contract_start_date <= d.as_of_date AND contract_end_date > d.as_of_date
GROUP BY account_id, d.as_of_date
