-- Registrations and distinct registered people per district name key.
WITH r AS (
  SELECT DISTINCT registration_ref, passport_number,
         replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key
  FROM voter_feed WHERE district_name IS NOT NULL
)
SELECT district_key, count(*)::BIGINT AS registrations,
       count(DISTINCT passport_number)::BIGINT AS voters
FROM r GROUP BY district_key
