-- uses: vacancy_spells
WITH spells AS (FROM vacancy_spells WHERE NOT from_first)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY quarters) AS still_vacant
FROM (
  SELECT span AS quarters, count(*) AS at_risk,
    count(*) FILTER (s.quarters = span AND reoccupied_on IS NOT NULL) AS ended,
    count(*) FILTER (s.quarters = span AND reoccupied_on IS NULL) AS censored
  FROM (SELECT unnest(generate_series(1, max(quarters))) AS span FROM spells) JOIN spells s ON s.quarters >= span
  GROUP BY span
)
