-- uses: current_sales, delivered_sales
SELECT * EXCLUDE (record_id)
FROM (SELECT * FROM current_sales UNION ALL BY NAME SELECT * FROM delivered_sales WHERE sale_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY end_date DESC, start_date DESC, record_id DESC NULLS LAST) = 1
