-- uses: market_sales
WITH located AS (
  FROM market_sales
  WHERE parcel_id IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), candidates AS (
  SELECT a.sale_id, b.sale_id AS comparable_sale_id, b.price AS comparable_price,
    round(2 * 6371000 * asin(sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))
    )::BIGINT AS distance_m
  FROM located a JOIN located b
    ON a.parcel_id <> b.parcel_id AND b.sale_date BETWEEN a.sale_date - 365 AND a.sale_date - 1
)
SELECT sale_id,
  row_number() OVER (PARTITION BY sale_id ORDER BY distance_m, comparable_sale_id)::INT AS comparable_rank,
  comparable_sale_id, distance_m, comparable_price
FROM candidates
WHERE distance_m <= 500
QUALIFY comparable_rank <= 5
