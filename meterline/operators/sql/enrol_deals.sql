-- Each deal's pricing variant re-derived from its account's single arm, eligible types and the window.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
cfg AS (
    SELECT json_extract_string(doc, '$.experiment.window_start')::DATE AS ws,
           json_extract_string(doc, '$.experiment.window_end')::DATE AS we,
           json_extract_string(doc, '$.experiment.eligible_deal_types')::VARCHAR[] AS types
    FROM r
),
arms AS (
    SELECT account_id, min(pricing_variant) AS arm FROM deals WHERE pricing_variant IN ('control', 'test')
    GROUP BY account_id HAVING count(DISTINCT pricing_variant) = 1
),
x AS (
    SELECT d.transaction_id, d.pricing_variant AS old,
           CASE WHEN list_contains(cfg.types, d.deal_type) AND d.close_date BETWEEN cfg.ws AND cfg.we AND a.arm IS NOT NULL
                THEN a.arm ELSE 'not_in_test' END AS new
    FROM deals d CROSS JOIN cfg LEFT JOIN arms a USING (account_id)
)
SELECT transaction_id, new AS pricing_variant, old IS DISTINCT FROM new AS changed FROM x
