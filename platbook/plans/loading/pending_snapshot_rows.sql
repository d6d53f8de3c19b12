-- uses: accepted_lines
SELECT address_key, start_date, end_date, line_id, street_num, street_name, zip_code, address_vacancy_indicator
FROM accepted_lines ANTI JOIN address_snapshots USING (address_key, start_date)
QUALIFY row_number() OVER (PARTITION BY address_key, start_date ORDER BY line_id) = 1
