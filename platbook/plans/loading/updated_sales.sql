-- uses: delivered_sales, sales_period_reload
SELECT * FROM sales_period_reload
UNION ALL BY NAME
SELECT * EXCLUDE (record_id) FROM delivered_sales ANTI JOIN sales_period_reload USING (start_date, end_date)
