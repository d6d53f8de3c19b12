-- uses: snapshot_values
SELECT line_id,
  field['zip_code'] AS zip_code, field['route_num'] AS route_num, field['zip4'] AS zip4,
  field['walk_sequence']::BIGINT AS walk_sequence, field['street_num'] AS street_num,
  field['street_pre_directional'] AS street_pre_directional, field['street_name'] AS street_name,
  field['street_post_directional'] AS street_post_directional, field['street_suffix'] AS street_suffix,
  field['secondary_unit_designator'] AS secondary_unit_designator,
  field['secondary_unit_number'] AS secondary_unit_number,
  field['address_vacancy_indicator'] AS address_vacancy_indicator,
  field['throw_back_indicator'] AS throw_back_indicator,
  field['seasonal_delivery_indicator'] AS seasonal_delivery_indicator, field['dnd_indicator'] AS dnd_indicator,
  field['college_indicator'] AS college_indicator,
  field['college_start_suppression_date']::DATE AS college_start_suppression_date,
  field['college_end_suppression_date']::DATE AS college_end_suppression_date,
  field['address_style_flag'] AS address_style_flag,
  field['simplify_address_count']::BIGINT AS simplify_address_count, field['drop_indicator'] AS drop_indicator,
  field['delivery_point_usage_code'] AS delivery_point_usage_code, field['dpbc_digit']::BIGINT AS dpbc_digit,
  field['dpbc_check_digit']::BIGINT AS dpbc_check_digit, field['update_date']::DATE AS update_date,
  field['file_release_date']::DATE AS file_release_date,
  field['override_file_release_date']::DATE AS override_file_release_date,
  field['county_num']::BIGINT AS county_num, field['county_name'] AS county_name, field['city_name'] AS city_name,
  field['state_code'] AS state_code, field['state_num']::BIGINT AS state_num,
  field['congressional_district_number'] AS congressional_district_number,
  field['owgm_indicator'] AS owgm_indicator, field['record_type_code'] AS record_type_code,
  field['address_key']::BIGINT AS address_key, field['address_type']::BIGINT AS address_type,
  field['delivery_point_type_code'] AS delivery_point_type_code,
  field['no_stat__new_growth'] AS no_stat__new_growth, field['no_stat__vacant'] AS no_stat__vacant,
  field['no_stat__throwback'] AS no_stat__throwback, field['no_stat__drop_apartments'] AS no_stat__drop_apartments,
  field['general_nostat_indicator'] AS general_nostat_indicator, field['filler'] AS filler,
  start_date, end_date
FROM (
  SELECT line_id, start_date, end_date, map_from_entries(list((field_name, value))) AS field
  FROM snapshot_values
  GROUP BY ALL
  HAVING count(raw_value) = count(value)
)
