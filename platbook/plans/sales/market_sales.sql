-- uses: current_sales
SELECT *, amt_sale_price AS price
FROM current_sales
WHERE term_of_sale = 'MARKET' AND is_multi_parcel_sale = 'N' AND amt_sale_price > 0 AND sale_date IS NOT NULL
