-- The rows of a table called lines whose column line isn't blank, with that line's four standard parts.
WITH split AS (
  SELECT * EXCLUDE (line), regexp_extract_all(translate(upper(line), '.,', ''), '[^ \t-\r]+') AS words
  FROM lines
  WHERE regexp_matches(line, '[^ \t-\r]')
), numbered AS (
  SELECT *, if(regexp_full_match(words[1], '[0-9]+[A-Z]?'), words[1], '') AS house_number,
    if(house_number = '', words, words[2:]) AS street
  FROM split
), typed AS (
  SELECT *, CASE WHEN len(street) < 2 THEN ''
      WHEN street[-1] IN ('STREET', 'ST') THEN 'ST' WHEN street[-1] IN ('AVENUE', 'AVE') THEN 'AVE'
      WHEN street[-1] IN ('ROAD', 'RD') THEN 'RD' WHEN street[-1] IN ('DRIVE', 'DR') THEN 'DR'
      WHEN street[-1] IN ('BOULEVARD', 'BLVD') THEN 'BLVD' WHEN street[-1] IN ('COURT', 'CT') THEN 'CT'
      WHEN street[-1] IN ('LANE', 'LN') THEN 'LN' WHEN street[-1] IN ('PLACE', 'PL') THEN 'PL'
      ELSE '' END AS street_type,
    if(street_type = '', street, street[:-2]) AS rest
  FROM numbered
)
SELECT * EXCLUDE (words, street, rest, street_type),
  if(len(rest) > 1 AND rest[1] IN ('NORTH', 'N', 'SOUTH', 'S', 'EAST', 'E', 'WEST', 'W'), rest[1][1], '') AS direction,
  coalesce(array_to_string(if(direction = '', rest, rest[2:]), ' '), '') AS street_name,
  street_type
FROM typed
