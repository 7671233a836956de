-- Districts with postcodes, one candidate per district name.
-- First run: the store holds only the reference parties and candidates.
WITH
city_in AS (SELECT DISTINCT address_ref, trim(city_name) AS city_name FROM address_feed),
cities AS (
  SELECT row_number() OVER (ORDER BY address_ref)::BIGINT AS city_id, city_name, replace(upper(trim(city_name)), 'ẞ', 'SS') AS name_key
  FROM (SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(city_name)), 'ẞ', 'SS') ORDER BY address_ref) AS rn FROM city_in
        WHERE city_name IS NOT NULL AND city_name <> '' AND length(city_name) <= 20) WHERE rn = 1),
di_in AS (
  SELECT DISTINCT address_ref, trim(district_name) AS district_name, replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key,
         trim(postcode_number) AS postcode_number, replace(upper(trim(city_name)), 'ẞ', 'SS') AS city_key FROM address_feed),
di_cand AS (
  SELECT address_ref, district_name, district_key, postcode_number, city_key FROM (
    SELECT *, row_number() OVER (PARTITION BY district_key ORDER BY address_ref) AS rn
    FROM di_in) WHERE rn = 1),
di_code AS (
  SELECT postcode_number, min(address_ref) AS first_ref FROM di_cand
  WHERE postcode_number IS NOT NULL GROUP BY postcode_number),
di_city AS (SELECT name_key AS city_key, count(*) AS n, min(city_id) AS city_id FROM cities GROUP BY 1),
districts AS (
  SELECT row_number() OVER (ORDER BY c.address_ref)::BIGINT AS district_id, c.district_name,
         c.postcode_number, m.city_id, c.district_key
  FROM di_cand c JOIN di_city m ON m.city_key = c.city_key AND m.n = 1
  LEFT JOIN di_code f ON f.postcode_number = c.postcode_number
  WHERE c.district_name IS NOT NULL AND c.district_name <> '' AND length(c.district_name) <= 20
    AND c.postcode_number IS NOT NULL AND c.postcode_number <> '' AND length(c.postcode_number) <= 20
    AND NOT coalesce(f.first_ref < c.address_ref, false))
SELECT district_id, district_name, postcode_number, city_id FROM districts
