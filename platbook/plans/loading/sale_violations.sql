-- uses: sale_values
SELECT record_id, file_path, field_name, raw_value, expected_type
FROM sale_values
WHERE raw_value IS NOT NULL AND value IS NULL
