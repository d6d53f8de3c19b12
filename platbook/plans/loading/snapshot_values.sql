-- One row per line and kept field, with its stripped text and, if that fits the column's type, its value.
WITH fields AS (
  SELECT field_reference, unnest(layout) AS entry, generate_subscripts(layout, 1) AS place
  FROM (SELECT field_reference, from_json(spec_json -> 'widths', '[["VARCHAR"]]') AS layout FROM field_references)
), spans AS (
  SELECT field_reference, entry[2] AS field_name, entry[1]::INT AS width,
    sum(entry[1]::INT) OVER (PARTITION BY field_reference ORDER BY place)::INT AS last_position
  FROM fields
), cut AS (
  SELECT line_id, file_path, start_date, end_date, field_name, lower(column_type) AS expected_type,
    nullif(trim(substr(line_text, last_position - width + 1, width), ' ' || chr(9)), '') AS raw_value
  FROM snapshot_lines JOIN deliveries USING (file_path) JOIN spans USING (field_reference)
  JOIN (DESCRIBE address_snapshots) ON column_name = field_name
  WHERE feed = 'address' AND trim(line_text, ' ' || chr(9)) <> ''
)
SELECT *, CASE expected_type
  WHEN 'bigint' THEN CASE WHEN regexp_full_match(raw_value, '[+-]?\d+') THEN try_cast(raw_value AS BIGINT)::VARCHAR END
  WHEN 'date' THEN CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
    AND raw_value NOT LIKE '%0000%'
    THEN try_strptime(raw_value, ['%Y-%m-%d', '%m/%d/%Y'])::DATE::VARCHAR END
  ELSE raw_value END AS value
FROM cut
