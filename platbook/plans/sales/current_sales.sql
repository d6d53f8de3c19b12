SELECT * FROM property_sales
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY end_date DESC, start_date DESC,
  parcel_id DESC, address DESC, sale_date DESC, amt_sale_price DESC, grantor DESC, grantee DESC, liber_page DESC,
  term_of_sale DESC, sale_verification DESC, sale_instrument DESC, sale_number DESC, pct_property_transferred DESC,
  is_multi_parcel_sale DESC, property_class_code DESC, property_class_description DESC, ecf_neighborhood DESC,
  neighborhood DESC, council_district DESC, zip_code DESC, street_number DESC, street_prefix DESC, street_name DESC,
  street_type DESC, unit_number DESC, longitude DESC, latitude DESC) = 1
