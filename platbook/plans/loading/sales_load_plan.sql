-- uses: sale_columns
SELECT *, CASE WHEN loaded_rows > 0 THEN 'skip' WHEN missing_columns > 0 THEN 'refuse' ELSE 'load' END AS load_action
FROM (
  SELECT file_path, start_date, end_date,
    (SELECT count(*) FROM sale_csv_records r WHERE r.file_path = d.file_path AND record_text <> '') AS records,
    (SELECT count(*) FROM property_sales s WHERE s.start_date = d.start_date
      AND s.end_date = d.end_date) AS loaded_rows,
    (SELECT count(DISTINCT (s.start_date, s.end_date)) FROM property_sales s
     WHERE s.start_date <= d.end_date AND s.end_date >= d.start_date
       AND (s.start_date <> d.start_date OR s.end_date <> d.end_date)) AS overlapping_periods,
    (SELECT count(*) FROM sale_columns c WHERE c.file_path = d.file_path AND place IS NULL) AS missing_columns
  FROM deliveries d
  WHERE feed = 'sale'
)
