-- uses: ownership_periods, parcel_vacancy
SELECT start_date, owner,
  row_number() OVER (PARTITION BY start_date ORDER BY vacant_parcels DESC, owner)::INT AS owner_rank,
  parcels, vacant_parcels
FROM (
  SELECT start_date, owner, count(*) AS parcels, count(*) FILTER (status = 'vacant') AS vacant_parcels
  FROM parcel_vacancy JOIN ownership_periods USING (parcel_id)
  WHERE from_date <= start_date AND (until_date IS NULL OR until_date > start_date)
  GROUP BY ALL
)
WHERE vacant_parcels > 0
QUALIFY owner_rank <= 100
