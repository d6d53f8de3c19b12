-- uses: current_sales
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY sale_date, sale_id) AS place,
    row_number() OVER (PARTITION BY parcel_id, owner ORDER BY sale_date, sale_id) AS place_for_owner
  FROM (SELECT *, upper(trim(grantee, ' ')) AS owner FROM current_sales)
  WHERE parcel_id IS NOT NULL AND sale_date IS NOT NULL AND owner <> ''
)
SELECT arg_min(sale_id, place) AS first_sale_id, parcel_id, owner, min(sale_date) AS from_date,
  lead(min(sale_date)) OVER (PARTITION BY parcel_id ORDER BY min(place)) AS until_date, count(*) AS sale_count
FROM numbered
GROUP BY parcel_id, owner, place - place_for_owner
