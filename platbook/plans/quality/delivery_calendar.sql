WITH waiting AS (SELECT start_date FROM deliveries WHERE feed = 'address'),
calendar AS (
  SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 3 MONTH))::DATE AS start_date
  FROM (FROM waiting UNION SELECT start_date FROM address_snapshots)
), per_key AS (
  SELECT start_date, address_key, count(*) AS copies, count(*) FILTER (file_release_date > end_date) AS late,
    count(DISTINCT (
      address_vacancy_indicator, throw_back_indicator, seasonal_delivery_indicator, drop_indicator,
      delivery_point_usage_code, record_type_code, no_stat__new_growth, no_stat__vacant, no_stat__throwback,
      no_stat__drop_apartments, general_nostat_indicator, route_num, walk_sequence,
        congressional_district_number)) AS states
  FROM address_snapshots
  GROUP BY ALL
)
SELECT start_date,
  CASE WHEN start_date IN (FROM waiting) THEN if(count(copies) > 0, 'reissued', 'waiting')
    ELSE if(count(copies) > 0, 'loaded', 'missing') END AS status,
  coalesce(sum(copies), 0)::BIGINT AS row_count,
  count(address_key) AS address_keys,
  coalesce(sum(copies) FILTER (address_key IS NULL), 0)::BIGINT AS unkeyed_rows,
  count(address_key) FILTER (copies > 1) AS repeated_keys,
  count(address_key) FILTER (states > 1) AS conflicting_keys,
  coalesce(sum(late), 0)::BIGINT AS late_rows
FROM calendar LEFT JOIN per_key USING (start_date)
GROUP BY start_date
