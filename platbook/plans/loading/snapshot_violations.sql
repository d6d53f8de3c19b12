-- uses: snapshot_values
SELECT line_id, field_name, file_path, raw_value, expected_type
FROM snapshot_values
WHERE raw_value IS NOT NULL AND value IS NULL
