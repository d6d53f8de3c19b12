-- uses: unique_addresses
SELECT address_key,
  upper(trim(coalesce(street_num, ''), ' ')) AS house_number,
  upper(trim(concat_ws(' ', street_pre_directional, street_name, street_post_directional), ' ')) AS street_name,
  upper(trim(coalesce(street_suffix, ''), ' ')) AS street_type,
  upper(trim(coalesce(city_name, ''), ' ')) AS city,
  upper(trim(coalesce(state_code, ''), ' ')) AS state_code,
  upper(trim(coalesce(zip_code, ''), ' ')) AS zip_code
FROM unique_addresses a
WHERE address_key IS NOT NULL AND trim(a.street_name, ' ') <> 'PO BOX'
