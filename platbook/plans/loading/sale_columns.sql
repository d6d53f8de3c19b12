-- One row per sale delivery and mapped column, with its place in the header, or null if the header lacks it.
SELECT file_path, start_date, end_date, renames[header_name] AS field_name, list_position(headers, header_name) AS place
FROM (
  SELECT *, unnest(map_keys(renames)) AS header_name,
    list_transform(regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS headers
  FROM deliveries
  JOIN (SELECT field_reference, (spec_json -> 'renames')::MAP(VARCHAR, VARCHAR) AS renames FROM field_references)
    USING (field_reference)
  WHERE feed = 'sale'
)
