-- Within a run, a row's rank in its key and its rank among the key's rows of that state rise in step.
WITH ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY
    address_vacancy_indicator NULLS FIRST, throw_back_indicator NULLS FIRST,
    seasonal_delivery_indicator NULLS FIRST, drop_indicator NULLS FIRST, delivery_point_usage_code NULLS FIRST,
    record_type_code NULLS FIRST, no_stat__new_growth NULLS FIRST, no_stat__vacant NULLS FIRST,
    no_stat__throwback NULLS FIRST, no_stat__drop_apartments NULLS FIRST, general_nostat_indicator NULLS FIRST,
    route_num NULLS FIRST, walk_sequence NULLS FIRST, congressional_district_number NULLS FIRST) AS state
  FROM address_snapshots
), numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY address_key ORDER BY start_date, state)
    - dense_rank() OVER (PARTITION BY address_key, state ORDER BY start_date) AS run
  FROM ranked
)
SELECT address_key, min(start_date) AS start_date, max(end_date) AS end_date,
  min(street_num) AS street_num, min(street_pre_directional) AS street_pre_directional,
  min(street_name) AS street_name, min(street_post_directional) AS street_post_directional,
  min(street_suffix) AS street_suffix, min(city_name) AS city_name, min(state_code) AS state_code,
  min(zip_code) AS zip_code, min(address_vacancy_indicator) AS address_vacancy_indicator,
  min(throw_back_indicator) AS throw_back_indicator,
  min(seasonal_delivery_indicator) AS seasonal_delivery_indicator, min(drop_indicator) AS drop_indicator,
  min(delivery_point_usage_code) AS delivery_point_usage_code, min(record_type_code) AS record_type_code,
  min(no_stat__new_growth) AS no_stat__new_growth, min(no_stat__vacant) AS no_stat__vacant,
  min(no_stat__throwback) AS no_stat__throwback, min(no_stat__drop_apartments) AS no_stat__drop_apartments,
  min(general_nostat_indicator) AS general_nostat_indicator, min(route_num) AS route_num,
  min(walk_sequence) AS walk_sequence, min(congressional_district_number) AS congressional_district_number,
  min(dnd_indicator) AS dnd_indicator, min(college_indicator) AS college_indicator,
  min(address_style_flag) AS address_style_flag, min(simplify_address_count) AS simplify_address_count
FROM numbered
GROUP BY address_key, state, run
