WITH kept AS (
  SELECT address_key, start_date,
    address_vacancy_indicator, throw_back_indicator, seasonal_delivery_indicator, drop_indicator,
    delivery_point_usage_code, record_type_code, no_stat__new_growth, no_stat__vacant, no_stat__throwback,
    no_stat__drop_apartments, general_nostat_indicator, route_num, walk_sequence::VARCHAR AS walk_sequence,
    congressional_district_number
  FROM address_snapshots s
  WHERE address_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY address_key, start_date ORDER BY update_date DESC NULLS LAST,
    s.address_vacancy_indicator NULLS FIRST, s.throw_back_indicator NULLS FIRST,
    s.seasonal_delivery_indicator NULLS FIRST, s.drop_indicator NULLS FIRST,
    s.delivery_point_usage_code NULLS FIRST, s.record_type_code NULLS FIRST, s.no_stat__new_growth NULLS FIRST,
    s.no_stat__vacant NULLS FIRST, s.no_stat__throwback NULLS FIRST, s.no_stat__drop_apartments NULLS FIRST,
    s.general_nostat_indicator NULLS FIRST, s.route_num NULLS FIRST, s.walk_sequence NULLS FIRST,
    s.congressional_district_number NULLS FIRST) = 1
)
SELECT address_key, start_date, column_name, lag(start_date) OVER timeline AS previous_start_date,
  lag(new_value) OVER timeline AS old_value, new_value
FROM kept UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (address_key, start_date))))
WINDOW timeline AS (PARTITION BY address_key, column_name ORDER BY start_date)
QUALIFY previous_start_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
