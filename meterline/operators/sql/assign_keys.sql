-- Sequential load-order ids and per-close-year deal references.
SELECT transaction_id,
       row_number() OVER (ORDER BY close_date, account_id, transaction_id)::BIGINT AS load_seq,
       'DL-' || year(close_date) || '-' ||
       lpad((row_number() OVER (PARTITION BY year(close_date) ORDER BY close_date, account_id, transaction_id))::VARCHAR, 6, '0') AS deal_ref
FROM deals
