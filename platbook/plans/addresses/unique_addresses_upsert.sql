-- uses: unique_addresses, snapshot_ingest
WITH everything AS (SELECT * FROM unique_addresses UNION ALL BY NAME SELECT * FROM snapshot_ingest),
folded AS (WITH address_snapshots AS (SELECT * FROM everything) SELECT * FROM (${unique_addresses}))
SELECT folded.*,
  CASE WHEN stored.start_date IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM folded THEN 'updated'
    ELSE 'unchanged' END AS change_type
FROM folded LEFT JOIN unique_addresses AS stored ON stored.address_key IS NOT DISTINCT FROM folded.address_key
