-- uses: readings, valid_geocodes
WITH cells AS (
  SELECT start_date, floor(longitude * 256)::BIGINT AS cell_x, floor(latitude * 256)::BIGINT AS cell_y,
    count(*) AS addresses, count(*) FILTER (is_vacant) AS vacant
  FROM readings JOIN valid_geocodes USING (address_key)
  GROUP BY ALL
)
SELECT a.*, sum(b.vacant) / sum(b.addresses) AS smoothed_rate
FROM cells a JOIN cells b ON a.start_date = b.start_date AND abs(a.cell_x - b.cell_x) <= 1
  AND abs(a.cell_y - b.cell_y) <= 1
GROUP BY ALL
