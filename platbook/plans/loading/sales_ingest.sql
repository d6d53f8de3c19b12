-- uses: delivered_sales
SELECT * FROM property_sales
UNION ALL BY NAME
SELECT * EXCLUDE (record_id) FROM delivered_sales ANTI JOIN property_sales USING (start_date, end_date)
