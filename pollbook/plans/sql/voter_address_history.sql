-- Each stay of a person at one address: its first registration, period and number of registrations.
WITH v AS (
  SELECT DISTINCT registration_ref, passport_number, received_at,
         replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key, replace(upper(trim(street_name)), 'ẞ', 'SS') AS street_key,
         replace(upper(trim(building_number)), 'ẞ', 'SS') AS building_key, replace(upper(trim(apartment_number)), 'ẞ', 'SS') AS apartment_key
  FROM voter_feed WHERE passport_number IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER p AS i FROM v WINDOW p AS (PARTITION BY passport_number ORDER BY received_at, registration_ref)
), starts AS (
  SELECT b.* FROM numbered b LEFT JOIN numbered a ON a.passport_number = b.passport_number AND a.i = b.i - 1
  WHERE a.i IS NULL OR a.district_key IS DISTINCT FROM b.district_key OR a.street_key IS DISTINCT FROM b.street_key
     OR a.building_key IS DISTINCT FROM b.building_key OR a.apartment_key IS DISTINCT FROM b.apartment_key
), people AS (SELECT passport_number, count(*) AS n FROM v GROUP BY 1)
SELECT registration_ref, passport_number, district_key, street_key, building_key, apartment_key,
       received_at AS valid_from, lead(received_at) OVER p AS valid_to,
       (coalesce(lead(i) OVER p, n + 1) - i)::BIGINT AS registrations
FROM starts JOIN people USING (passport_number) WINDOW p AS (PARTITION BY passport_number ORDER BY i)
