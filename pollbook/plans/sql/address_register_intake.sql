-- Streets, cities, districts, district streets and addresses from the address feed: appended and rejected or unresolved records.
-- Into a new store holding only the reference parties and candidates.
WITH
street_in AS (SELECT DISTINCT address_ref, trim(street_name) AS street_name FROM address_feed),
streets AS (
  SELECT row_number() OVER (ORDER BY address_ref)::BIGINT AS street_id, street_name, replace(upper(trim(street_name)), 'ẞ', 'SS') AS name_key
  FROM (SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(street_name)), 'ẞ', 'SS') ORDER BY address_ref) AS rn FROM street_in
        WHERE street_name IS NOT NULL AND street_name <> '' AND length(street_name) <= 20) WHERE rn = 1),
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
    AND NOT coalesce(f.first_ref < c.address_ref, false)),
ds_in AS (
  SELECT DISTINCT address_ref, replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key, replace(upper(trim(street_name)), 'ẞ', 'SS') AS street_key
  FROM address_feed),
ds_pairs AS (
  SELECT d.district_id, s.street_id, min(a.address_ref) AS first_ref
  FROM ds_in a JOIN districts d ON d.district_key = a.district_key
  JOIN streets s ON s.name_key = a.street_key GROUP BY 1, 2),
district_streets AS (
  SELECT row_number() OVER (ORDER BY first_ref, district_id, street_id)::BIGINT AS district_street_id,
         district_id, street_id FROM ds_pairs),
ds_index AS (
  SELECT x.district_street_id, d.district_key, s.name_key AS street_key
  FROM district_streets x JOIN districts d USING (district_id) JOIN streets s USING (street_id)),
ad_in AS (
  SELECT DISTINCT address_ref, replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key, replace(upper(trim(street_name)), 'ẞ', 'SS') AS street_key,
         trim(building_number) AS building_number, trim(apartment_number) AS apartment_number
  FROM address_feed),
addresses AS (
  SELECT row_number() OVER (ORDER BY a.address_ref, x.district_street_id)::BIGINT AS registration_id,
         x.district_street_id, a.building_number, a.apartment_number
  FROM ad_in a JOIN ds_index x ON x.district_key = a.district_key AND x.street_key = a.street_key
  WHERE a.building_number IS NOT NULL AND length(a.building_number) <= 10
    AND a.apartment_number IS NOT NULL AND length(a.apartment_number) <= 10),
addr_keys AS (
  SELECT x.district_key, x.street_key, replace(upper(trim(r.building_number)), 'ẞ', 'SS') AS building_key,
         replace(upper(trim(r.apartment_number)), 'ẞ', 'SS') AS apartment_key, count(*) AS n, min(r.registration_id) AS registration_id
  FROM addresses r JOIN ds_index x USING (district_street_id) GROUP BY 1, 2, 3, 4),
rej_district AS (
  SELECT c.address_ref FROM di_cand c
  LEFT JOIN di_city m ON m.city_key = c.city_key
  LEFT JOIN di_code f ON f.postcode_number = c.postcode_number
  WHERE c.district_name IS NULL OR c.district_name = '' OR length(c.district_name) > 20
     OR c.postcode_number IS NULL OR c.postcode_number = '' OR length(c.postcode_number) > 20
     OR coalesce(m.n, 0) <> 1 OR coalesce(f.first_ref < c.address_ref, false))
SELECT 'street' AS table_name, (SELECT count(*) FROM streets)::BIGINT AS appended_rows,
       (SELECT count(*) FROM street_in WHERE street_name IS NULL OR street_name = '' OR length(street_name) > 20)::BIGINT
         AS rejected_rows
UNION ALL
SELECT 'city', (SELECT count(*) FROM cities)::BIGINT,
       (SELECT count(*) FROM city_in WHERE city_name IS NULL OR city_name = '' OR length(city_name) > 20)::BIGINT
UNION ALL
SELECT 'district', (SELECT count(*) FROM districts)::BIGINT, (SELECT count(*) FROM rej_district)::BIGINT
UNION ALL
SELECT 'district_street', (SELECT count(*) FROM district_streets)::BIGINT,
       (SELECT count(*) FROM ds_in a
        WHERE NOT EXISTS (SELECT 1 FROM districts d WHERE d.district_key = a.district_key)
           OR NOT EXISTS (SELECT 1 FROM streets s WHERE s.name_key = a.street_key))::BIGINT
UNION ALL
SELECT 'registration_info', (SELECT count(*) FROM addresses)::BIGINT,
       (SELECT count(*) FROM ad_in a
        WHERE NOT EXISTS (SELECT 1 FROM ds_index x WHERE x.district_key = a.district_key AND x.street_key = a.street_key)
           OR a.building_number IS NULL OR length(a.building_number) > 10
           OR a.apartment_number IS NULL OR length(a.apartment_number) > 10)::BIGINT
