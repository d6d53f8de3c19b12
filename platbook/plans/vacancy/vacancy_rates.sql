-- uses: readings
WITH areas AS (
  SELECT start_date, area_level, county_name, zip_code, count(*) AS addresses, count(*) FILTER (is_vacant) AS vacant
  FROM (
    SELECT start_date, 'zip' AS area_level, county_name, zip_code, is_vacant FROM readings
    UNION ALL SELECT start_date, 'county', county_name, NULL, is_vacant FROM readings
    UNION ALL SELECT start_date, 'all', NULL, NULL, is_vacant FROM readings
  )
  GROUP BY ALL
)
SELECT a.*, a.vacant / a.addresses AS vacancy_rate, a.vacant - b.vacant AS vacant_change
FROM areas a LEFT JOIN areas b
  ON b.start_date = a.start_date - INTERVAL 1 YEAR AND a.area_level = b.area_level
  AND a.county_name IS NOT DISTINCT FROM b.county_name AND a.zip_code IS NOT DISTINCT FROM b.zip_code
