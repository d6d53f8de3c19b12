-- uses: snapshot_merge_deliveries
WITH address_snapshots AS (SELECT * FROM snapshot_merge_deliveries)
SELECT * FROM (${state_history})
