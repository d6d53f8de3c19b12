-- uses: sale_columns
-- One row per record and column of the deliveries with a whole header, with its text and, if that fits, its value.
WITH records AS (
  SELECT record_id, file_path, list_transform(regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
  FROM sale_csv_records
  WHERE record_text <> '' AND file_path NOT IN (SELECT file_path FROM sale_columns WHERE place IS NULL)
), cut AS (
  SELECT record_id, file_path, start_date, end_date, field_name, lower(column_type) AS expected_type,
    nullif(cells[place], '') AS raw_value
  FROM records JOIN sale_columns USING (file_path) JOIN (DESCRIBE property_sales) ON column_name = field_name
)
SELECT *, CASE expected_type
  WHEN 'varchar' THEN raw_value
  WHEN 'bigint' THEN CASE WHEN regexp_full_match(raw_value, '[+-]?\d+') THEN try_cast(raw_value AS BIGINT)::VARCHAR END
  WHEN 'date' THEN CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
    AND raw_value NOT LIKE '%0000%'
    THEN try_strptime(raw_value, ['%Y-%m-%d', '%m/%d/%Y'])::DATE::VARCHAR END
  ELSE CASE WHEN NOT regexp_full_match(raw_value, '[+-]?(\d+\.?\d*|\.\d+)') THEN NULL
    WHEN expected_type = 'double' THEN raw_value ELSE try_cast(raw_value AS DECIMAL(18, 2))::VARCHAR END
  END AS value
FROM cut
