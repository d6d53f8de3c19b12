-- uses: unique_addresses
SELECT zip_code, count(*) AS addresses, count(*) FILTER (outcome = 1) AS excluded,
  count(*) FILTER (outcome = 2) AS pending,
  count(*) FILTER (outcome = 3) AS located, count(*) FILTER (outcome = 4) AS failed,
  avg(confidence) FILTER (outcome = 3 AND confidence BETWEEN 0 AND 1) AS mean_confidence
FROM (
  SELECT zip_code, confidence,
    CASE WHEN street_name IS NULL OR trim(street_name, ' ') = 'PO BOX' THEN 1 WHEN g.address_key IS NULL THEN 2
      WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 3 ELSE 4 END AS outcome
  FROM unique_addresses a LEFT JOIN geocodes g ON a.address_key = g.address_key
  WHERE a.address_key IS NOT NULL
)
GROUP BY zip_code
