-- uses: snapshot_ingest
SELECT * FROM snapshot_ingest
UNION ALL BY NAME
SELECT * FROM address_snapshots ANTI JOIN snapshot_ingest USING (start_date, end_date)
