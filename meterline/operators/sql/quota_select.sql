-- An exact share of each tier's active accounts, the share being the tier's annual churn rate.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
rate AS (SELECT t.key AS current_tier, json_extract(t.value, '$.annual_churn_rate')::DECIMAL(6,4) AS rate FROM r, json_each(r.doc, '$.tiers') AS t),
a AS (
    SELECT DISTINCT account_id, current_tier, signup_date FROM accounts
    WHERE coalesce(account_status, 'active') = 'active'
),
k AS (
    SELECT a.account_id, a.current_tier, rate.rate,
           row_number() OVER (PARTITION BY a.current_tier ORDER BY a.signup_date, a.account_id) AS k
    FROM a JOIN rate USING (current_tier)
)
SELECT account_id, current_tier, k::BIGINT AS k FROM k WHERE floor(k * rate) > floor((k - 1) * rate)
