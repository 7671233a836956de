-- Cities named in the address feed.
-- First run: the store holds only the reference parties and candidates.
WITH
city_in AS (SELECT DISTINCT address_ref, trim(city_name) AS city_name FROM address_feed),
cities AS (
  SELECT row_number() OVER (ORDER BY address_ref)::BIGINT AS city_id, city_name, replace(upper(trim(city_name)), 'ẞ', 'SS') AS name_key
  FROM (SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(city_name)), 'ẞ', 'SS') ORDER BY address_ref) AS rn FROM city_in
        WHERE city_name IS NOT NULL AND city_name <> '' AND length(city_name) <= 20) WHERE rn = 1)
SELECT city_id, city_name FROM cities
