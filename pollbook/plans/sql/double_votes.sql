-- Voters recorded under more than one reference for the same poll.
WITH t AS (
  SELECT DISTINCT turnout_ref, passport_number,
         replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key,
         replace(upper(trim(street_name)), 'ẞ', 'SS') AS street_key,
         CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS voting_date
  FROM turnout_feed
)
SELECT passport_number, district_key, street_key, voting_date, count(*)::BIGINT AS records
FROM t
WHERE passport_number IS NOT NULL AND district_key IS NOT NULL AND street_key IS NOT NULL
  AND voting_date IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
