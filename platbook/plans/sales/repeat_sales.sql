-- uses: market_sales
SELECT *, (sale_date - previous_sale_date)::INT AS held_days, price::DOUBLE / previous_price::DOUBLE AS price_ratio
FROM (
  SELECT sale_id, parcel_id, sale_date, price, lag(sale_id) OVER timeline AS previous_sale_id,
    lag(sale_date) OVER timeline AS previous_sale_date, lag(price) OVER timeline AS previous_price
  FROM market_sales
  WHERE parcel_id IS NOT NULL
  WINDOW timeline AS (PARTITION BY parcel_id ORDER BY sale_date, sale_id)
)
WHERE previous_sale_id IS NOT NULL
