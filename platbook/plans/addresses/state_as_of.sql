-- uses: state_history
SELECT address_key, as_of, start_date, end_date,
  address_vacancy_indicator, throw_back_indicator, seasonal_delivery_indicator, drop_indicator,
  delivery_point_usage_code, record_type_code, no_stat__new_growth, no_stat__vacant, no_stat__throwback,
  no_stat__drop_apartments, general_nostat_indicator, route_num, walk_sequence, congressional_district_number
FROM state_history JOIN (VALUES (DATE '2021-05-15'), (DATE '2024-12-31')) AS asked (as_of)
  ON as_of BETWEEN start_date AND end_date
WHERE address_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address_key, as_of ORDER BY start_date DESC,
  address_vacancy_indicator DESC, throw_back_indicator DESC, seasonal_delivery_indicator DESC, drop_indicator DESC,
  delivery_point_usage_code DESC, record_type_code DESC, no_stat__new_growth DESC, no_stat__vacant DESC,
  no_stat__throwback DESC, no_stat__drop_apartments DESC, general_nostat_indicator DESC, route_num DESC,
  walk_sequence DESC, congressional_district_number DESC) = 1
