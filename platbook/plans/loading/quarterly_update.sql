-- uses: snapshot_merge_deliveries, updated_sales
WITH address_snapshots AS (SELECT * FROM snapshot_merge_deliveries), property_sales AS (SELECT * FROM updated_sales)
SELECT * FROM (${address_master})
