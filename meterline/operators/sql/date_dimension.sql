-- Daily calendar from the rulebook's data window start to the end of 2027.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
days AS (
    SELECT g::DATE AS d
    FROM r, generate_series(json_extract_string(doc, '$.calendar.data_window_start')::DATE, DATE '2027-12-31', INTERVAL 1 DAY) AS t(g)
)
SELECT d AS date_key, day(d)::SMALLINT AS day_of_month, month(d)::SMALLINT AS month_number,
       date_trunc('month', d)::DATE AS month_start, last_day(d) AS month_end, strftime(d, '%b') AS month_name,
       quarter(d)::SMALLINT AS quarter_number, 'Q' || quarter(d) || ' ' || year(d) AS quarter_label,
       year(d)::SMALLINT AS year_number, strftime(d, '%Y-%m') AS year_month, d = last_day(d) AS is_month_end
FROM days
