-- Each won expansion aligned with its parent contract; brute force over every covering parent.
WITH won AS (SELECT * FROM deals WHERE deal_stage = 'closed_won'),
pairs AS (
    SELECT a.transaction_id, a.close_date, a.contract_end_date AS old_end, a.contract_term_months AS old_term,
           p.transaction_id AS parent_transaction_id, p.contract_end_date AS new_end_date,
           row_number() OVER (PARTITION BY a.transaction_id ORDER BY p.contract_end_date DESC, p.transaction_id DESC) AS rn
    FROM won a JOIN won p
      ON p.account_id = a.account_id AND p.deal_type <> 'expansion'
     AND p.contract_start_date <= a.close_date AND a.close_date < p.contract_end_date
    WHERE a.deal_type = 'expansion' AND a.close_date IS NOT NULL
)
SELECT transaction_id, parent_transaction_id, new_end_date,
       greatest(12 * (year(new_end_date) - year(close_date)) + month(new_end_date) - month(close_date), 1)::INTEGER AS new_term_months,
       (old_end IS DISTINCT FROM new_end_date)
         OR (old_term IS DISTINCT FROM greatest(12 * (year(new_end_date) - year(close_date)) + month(new_end_date) - month(close_date), 1)) AS changed
FROM pairs WHERE rn = 1
