WITH counts AS (
  SELECT start_date, column_name, value, count(*) AS copies
  FROM (SELECT start_date, COLUMNS(* EXCLUDE (start_date, end_date))::VARCHAR FROM address_snapshots)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (start_date))))
  GROUP BY ALL
)
SELECT start_date, column_name, coalesce(max(copies) FILTER (value IS NULL), 0) AS null_rows,
  count(value) AS distinct_values, first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
  coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts
GROUP BY ALL
