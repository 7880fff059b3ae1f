-- The rate card flattened from the latest rulebook document.
WITH r AS (SELECT doc FROM rulebook ORDER BY effective_from DESC, version DESC LIMIT 1)
SELECT t.key AS contract_tier,
       json_extract(t.value, '$.rank')::SMALLINT AS tier_rank,
       json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2) AS annual_list_price_per_seat,
       json_extract(t.value, '$.annual_cost_to_serve_per_seat')::DECIMAL(12,2) AS annual_cost_per_seat,
       json_extract(t.value, '$.entitlements.included_seats')::INTEGER AS included_seats,
       json_extract(t.value, '$.entitlements.included_api_calls')::BIGINT AS included_api_calls,
       json_extract(t.value, '$.entitlements.included_storage_gb')::DECIMAL(12,2) AS included_storage_gb,
       json_extract(t.value, '$.elasticity_coefficient')::DECIMAL(6,3) AS elasticity_coefficient,
       json_extract(t.value, '$.test_list_uplift_pct')::DECIMAL(6,4) AS test_list_uplift_pct,
       coalesce(json_extract(r.doc, '$.expansion_rules.capacity_threshold_pct')::DECIMAL(6,4), 0.85) AS capacity_threshold_pct,
       round(1 - json_extract(t.value, '$.annual_cost_to_serve_per_seat')::DECIMAL(12,2)::DECIMAL(38,10)
                 / json_extract(t.value, '$.annual_list_price_per_seat')::DECIMAL(12,2), 4)::DECIMAL(6,4) AS target_gross_margin_pct
FROM r, json_each(r.doc, '$.tiers') AS t
