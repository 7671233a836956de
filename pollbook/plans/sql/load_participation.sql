-- Voter and election pairs from the turnout feed.
-- First run: the store holds only the reference parties and candidates.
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
vo_in AS (
  SELECT DISTINCT registration_ref, passport_number, trim(name) AS name, trim(surname) AS surname,
         CASE WHEN regexp_full_match(trim(date_of_birth), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(date_of_birth), '%Y-%m-%d')::DATE END AS date_of_birth, trim(gender) AS gender, replace(upper(trim(district_name)), 'ẞ', 'SS') AS dk, replace(upper(trim(street_name)), 'ẞ', 'SS') AS sk, replace(upper(trim(building_number)), 'ẞ', 'SS') AS bk, replace(upper(trim(apartment_number)), 'ẞ', 'SS') AS ak FROM voter_feed),
vo_ok AS (
  SELECT q.*, m.registration_id FROM vo_in q JOIN addr_keys m ON m.district_key = q.dk AND m.street_key = q.sk AND m.building_key = q.bk AND m.apartment_key = q.ak AND m.n = 1
  WHERE q.passport_number IS NOT NULL AND q.name IS NOT NULL AND length(q.name) <= 20
    AND q.surname IS NOT NULL AND length(q.surname) <= 20 AND q.date_of_birth IS NOT NULL
    AND q.gender IN ('male', 'female')),
voters AS (
  SELECT passport_number, name, surname, date_of_birth, gender, registration_id FROM (
    SELECT *, row_number() OVER (PARTITION BY passport_number ORDER BY registration_ref) AS rn FROM vo_ok)
  WHERE rn = 1),
po_in AS (
  SELECT DISTINCT poll_ref, replace(upper(trim(district_name)), 'ẞ', 'SS') AS dk, replace(upper(trim(street_name)), 'ẞ', 'SS') AS sk, replace(upper(trim(building_number)), 'ẞ', 'SS') AS bk, replace(upper(trim(apartment_number)), 'ẞ', 'SS') AS ak, CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS voting_date, number_of_people_who_voted,
         trim(type_of_votes) AS type_of_votes FROM poll_feed),
elections AS (
  SELECT row_number() OVER (ORDER BY q.poll_ref)::BIGINT AS elections_id, m.registration_id AS address_id,
         q.voting_date, q.number_of_people_who_voted, q.type_of_votes
  FROM po_in q JOIN addr_keys m ON m.district_key = q.dk AND m.street_key = q.sk AND m.building_key = q.bk AND m.apartment_key = q.ak AND m.n = 1
  WHERE q.voting_date > DATE '2000-01-01' AND q.number_of_people_who_voted IS NOT NULL
    AND (q.type_of_votes IS NULL OR q.type_of_votes IN ('online', 'graphic'))),
e_index AS (
  SELECT e.elections_id, x.district_key, x.street_key, e.voting_date
  FROM elections e JOIN addresses r ON r.registration_id = e.address_id JOIN ds_index x USING (district_street_id)),
tu AS (SELECT DISTINCT turnout_ref, passport_number, replace(upper(trim(district_name)), 'ẞ', 'SS') AS dk, replace(upper(trim(street_name)), 'ẞ', 'SS') AS sk,
                CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS vd FROM turnout_feed)
SELECT DISTINCT tu.passport_number, e.elections_id
FROM tu JOIN voters p USING (passport_number)
JOIN e_index e ON e.district_key = tu.dk AND e.street_key = tu.sk AND e.voting_date = tu.vd
