-- uses: current_sales
WITH RECURSIVE numbered AS (
  SELECT sale_id, parcel_id, upper(trim(grantor, ' ')) AS seller, nullif(upper(trim(grantee, ' ')), '') AS buyer,
    row_number() OVER (PARTITION BY parcel_id ORDER BY sale_date, sale_id) AS place
  FROM current_sales
  WHERE parcel_id IS NOT NULL AND sale_date IS NOT NULL
), parents AS (
  SELECT a.sale_id, a.parcel_id, arg_max(b.sale_id, b.place) AS parent_sale_id, a.place > 1 AS sold_before
  FROM numbered a LEFT JOIN numbered b ON a.parcel_id = b.parcel_id AND a.seller = b.buyer AND b.place < a.place
  GROUP BY ALL
), chains AS (
  SELECT sale_id, sale_id AS root_sale_id, 0 AS depth FROM parents WHERE parent_sale_id IS NULL
  UNION ALL
  SELECT p.sale_id, root_sale_id, depth + 1 FROM parents p JOIN chains c ON p.parent_sale_id = c.sale_id
)
SELECT sale_id, parcel_id, parent_sale_id, root_sale_id, depth, sold_before AND parent_sale_id IS NULL AS broken
FROM parents JOIN chains USING (sale_id)
