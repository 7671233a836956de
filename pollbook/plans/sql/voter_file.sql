-- Every registered person with the address of the latest registration and the voting record since the first.
WITH v AS (SELECT DISTINCT * FROM voter_feed WHERE passport_number IS NOT NULL),
people AS (
  SELECT passport_number, arg_max(v, struct_pack(received_at, registration_ref)) AS now, min(received_at)::DATE AS since
  FROM v GROUP BY ALL
), polls AS (
  SELECT DISTINCT TRY_CAST(trim(voting_date) AS DATE) AS day FROM poll_feed
  WHERE regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}')
), votes AS (
  SELECT DISTINCT passport_number, TRY_CAST(trim(voting_date) AS DATE) AS day, TRUE AS voted FROM turnout_feed
  WHERE regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}')
), per_day AS (
  SELECT passport_number, day, voted, max(CASE WHEN voted THEN day END) OVER (PARTITION BY passport_number) AS last
  FROM people JOIN polls ON day >= since LEFT JOIN votes USING (passport_number, day)
), record AS (
  SELECT passport_number, count(*) AS election_days, count(voted) AS voted, any_value(last) AS last_voted,
         count(*) FILTER (WHERE last IS NULL OR day > last) AS missed
  FROM per_day GROUP BY ALL
)
SELECT passport_number, trim(now.name), trim(now.surname), trim(now.district_name), trim(now.street_name),
       trim(now.building_number), trim(now.apartment_number), coalesce(election_days, 0), coalesce(r.voted, 0),
       last_voted, coalesce(missed, 0)
FROM people LEFT JOIN record r USING (passport_number)
