-- uses: delivered_sales, sales_load_plan
WITH reloaded AS (SELECT start_date, end_date FROM sales_load_plan WHERE loaded_rows > 0 AND missing_columns = 0)
SELECT * FROM property_sales ANTI JOIN reloaded USING (start_date, end_date)
UNION ALL BY NAME
SELECT * EXCLUDE (record_id) FROM delivered_sales SEMI JOIN reloaded USING (start_date, end_date)
