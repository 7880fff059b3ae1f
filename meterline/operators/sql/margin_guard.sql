-- Approver band by discount, inclusive tops, and margin-floor escalation, compared exactly in decimals.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
bands AS (
    SELECT json_extract(b.value, '$.max_discount_pct')::DECIMAL(10,4) AS top, json_extract_string(b.value, '$.approver') AS approver
    FROM r, json_each(r.doc, '$.discount_governance.approval_bands') AS b
),
floor_pct AS (SELECT json_extract(doc, '$.discount_governance.floor_margin_pct')::DECIMAL(10,4) AS f FROM r),
priced AS (SELECT * FROM deals WHERE list_price > 0 AND realized_price > 0)
SELECT p.transaction_id, p.deal_id,
       (p.list_price - p.realized_price)::DOUBLE / p.list_price::DOUBLE AS discount,
       (p.realized_price - p.unit_cost)::DOUBLE / p.realized_price::DOUBLE AS gm_pct,
       coalesce(
           (SELECT approver FROM bands WHERE p.list_price - p.realized_price <= bands.top * p.list_price ORDER BY top LIMIT 1),
           (SELECT approver FROM bands ORDER BY top DESC LIMIT 1)) AS approver,
       (p.realized_price - p.unit_cost) < (SELECT f FROM floor_pct) * p.realized_price AS escalate
FROM priced p
