-- uses: current_sales
WITH RECURSIVE links AS (
  SELECT DISTINCT a.parcel_id AS reached, b.parcel_id AS onward
  FROM current_sales a JOIN current_sales b
    ON a.sale_date = b.sale_date AND trim(a.liber_page, ' ') = nullif(trim(b.liber_page, ' '), '')
  WHERE a.parcel_id <> b.parcel_id
), reach AS (
  SELECT parcel_id, parcel_id AS reached FROM current_sales WHERE parcel_id IS NOT NULL
  UNION
  SELECT parcel_id, onward FROM reach JOIN links USING (reached)
)
SELECT parcel_id, min(reached) AS assemblage_id, count(DISTINCT reached) AS parcels FROM reach GROUP BY parcel_id
