-- uses: sale_values
SELECT
  field['sale_id']::BIGINT AS sale_id, field['parcel_id'] AS parcel_id, field['address'] AS address,
  field['sale_date']::DATE AS sale_date, field['amt_sale_price']::DECIMAL(18,2) AS amt_sale_price,
  field['grantor'] AS grantor, field['grantee'] AS grantee, field['liber_page'] AS liber_page,
  field['term_of_sale'] AS term_of_sale, field['sale_verification'] AS sale_verification,
  field['sale_instrument'] AS sale_instrument, field['sale_number']::BIGINT AS sale_number,
  field['pct_property_transferred']::DOUBLE AS pct_property_transferred,
  field['is_multi_parcel_sale'] AS is_multi_parcel_sale, field['property_class_code'] AS property_class_code,
  field['property_class_description'] AS property_class_description, field['ecf_neighborhood'] AS ecf_neighborhood,
  field['neighborhood'] AS neighborhood, field['council_district'] AS council_district,
  field['zip_code'] AS zip_code, field['street_number'] AS street_number, field['street_prefix'] AS street_prefix,
  field['street_name'] AS street_name, field['street_type'] AS street_type, field['unit_number'] AS unit_number,
  field['longitude']::DOUBLE AS longitude, field['latitude']::DOUBLE AS latitude,
  start_date, end_date, record_id
FROM (
  SELECT record_id, start_date, end_date, map_from_entries(list((field_name, value))) AS field
  FROM sale_values
  GROUP BY ALL
)
