-- Stays of deals in each open CRM stage, what follows them, and stated against actual win rates.
WITH k AS (
    SELECT DISTINCT ON (change_id) d.*, m.crm_stage AS label, m.deal_stage AS stage
    FROM deal_changes d JOIN stage_map m ON m.crm_stage = lower(regexp_replace(regexp_replace(d.crm_stage, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
),
n AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY modified_at, change_id) AS i FROM k),
e AS (SELECT deal_id, min(i) AS last, arg_min(stage, i) AS outcome FROM n WHERE stage <> 'open' GROUP BY 1),
p AS (SELECT n.*, outcome, lag(label) OVER (PARTITION BY n.deal_id ORDER BY i) AS was FROM n LEFT JOIN e USING (deal_id) WHERE last IS NULL OR i <= last),
s AS (
    SELECT *, lead(stage) OVER (PARTITION BY deal_id ORDER BY i) AS next, lead(modified_at) OVER (PARTITION BY deal_id ORDER BY i) AS ended
    FROM p WHERE was IS DISTINCT FROM label
),
f AS (SELECT label, deal_id, any_value(outcome) AS outcome, arg_min_null(win_probability, i) AS stated FROM s WHERE stage = 'open' GROUP BY 1, 2),
w AS (
    SELECT label, avg(stated::DOUBLE) AS stated_win_rate, avg((outcome = 'closed_won')::INTEGER) AS actual_win_rate
    FROM f WHERE outcome IS NOT NULL GROUP BY 1
),
t AS (
    SELECT label, count(DISTINCT deal_id) AS deals, count(*) AS stays, median((epoch_us(ended) - epoch_us(modified_at))::DOUBLE) / 86400000000 AS median_days,
           count(*) FILTER (WHERE next = 'closed_won') AS won_next, count(*) FILTER (WHERE next = 'closed_lost') AS lost_next,
           count(*) FILTER (WHERE next IS NULL) AS still_open
    FROM s WHERE stage = 'open' GROUP BY 1
)
SELECT label AS crm_stage, t.* EXCLUDE (label), stated_win_rate, actual_win_rate FROM t LEFT JOIN w USING (label)
