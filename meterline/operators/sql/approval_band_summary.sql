-- Priced and won deals, booked value, discount given and escalations per discount approver band.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1),
bands AS (
    SELECT json_extract(b.value, '$.max_discount_pct')::DECIMAL(10,4) AS top, json_extract_string(b.value, '$.approver') AS approver
    FROM r, json_each(r.doc, '$.discount_governance.approval_bands') AS b
),
fl AS (SELECT json_extract(doc, '$.discount_governance.floor_margin_pct')::DECIMAL(10,4) AS f FROM r),
g AS (
    SELECT p.*,
           coalesce(
               (SELECT approver FROM bands WHERE p.list_price - p.realized_price <= bands.top * p.list_price ORDER BY top LIMIT 1),
               (SELECT approver FROM bands ORDER BY top DESC LIMIT 1)) AS approver,
           (p.realized_price - p.unit_cost) < (SELECT f FROM fl) * p.realized_price AS escalate
    FROM deals p WHERE p.list_price > 0 AND p.realized_price > 0
)
SELECT approver, count(*)::BIGINT AS priced_deals,
       count(*) FILTER (WHERE deal_stage = 'closed_won')::BIGINT AS won_deals,
       coalesce(sum(realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0)::DECIMAL(24,2) AS booked_acv,
       coalesce(sum(list_price - realized_price) FILTER (WHERE deal_stage = 'closed_won'), 0)::DECIMAL(24,2) AS discount_given,
       count(*) FILTER (WHERE escalate)::BIGINT AS escalations,
       (count(*) FILTER (WHERE escalate))::DOUBLE / count(*) AS escalation_rate
FROM g GROUP BY approver
