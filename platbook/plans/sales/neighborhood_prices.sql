-- uses: market_sales
WITH yearly AS (
  SELECT neighborhood, year(sale_date)::INT AS sale_year, count(*) AS sale_count,
    sum(price)::DECIMAL(28, 2) AS total_price, median(price::DOUBLE) AS median_price
  FROM market_sales
  GROUP BY ALL
)
SELECT a.*, a.median_price / b.median_price AS median_ratio
FROM yearly a LEFT JOIN yearly b ON a.neighborhood IS NOT DISTINCT FROM b.neighborhood AND a.sale_year = b.sale_year + 1
