-- Deals modified after the ledger snapshot, with their latest change.
WITH c AS (SELECT DISTINCT * FROM deal_changes WHERE modified_at > TIMESTAMP '2026-07-01 00:00:00')
SELECT deal_id,
       arg_max(change_id, (modified_at, change_id)) AS latest_change_id,
       max(modified_at) AS latest_modified_at,
       count(DISTINCT change_id)::BIGINT AS changes
FROM c GROUP BY deal_id
