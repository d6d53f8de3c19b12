SELECT * EXCLUDE (unit, is_vacant), count(DISTINCT unit) AS units,
  count(DISTINCT unit) FILTER (is_vacant) AS vacant_units
FROM (
  SELECT start_date,
    upper(trim(coalesce(zip_code, ''), ' ')) AS zip_code, upper(trim(coalesce(street_num, ''), ' ')) AS street_num,
    upper(trim(coalesce(street_pre_directional, ''), ' ')) AS street_pre_directional,
    upper(trim(coalesce(street_name, ''), ' ')) AS street_name,
    upper(trim(coalesce(street_post_directional, ''), ' ')) AS street_post_directional,
    upper(trim(coalesce(street_suffix, ''), ' ')) AS street_suffix,
    [upper(trim(coalesce(secondary_unit_designator, ''), ' ')),
      upper(trim(coalesce(secondary_unit_number, ''), ' '))] AS unit,
    address_vacancy_indicator = 'Y' AS is_vacant
  FROM address_snapshots s
  WHERE s.street_num IS NOT NULL AND trim(s.street_name, ' ') <> 'PO BOX'
)
GROUP BY ALL
HAVING units >= 2
