-- People registered in each district on each election day, and those of them who voted that day.
WITH days AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS voting_date
  FROM poll_feed
), v AS (
  SELECT DISTINCT registration_ref, passport_number, received_at, replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key
  FROM voter_feed WHERE passport_number IS NOT NULL
), latest AS (
  SELECT voting_date, passport_number, arg_max(struct_pack(k := district_key), (received_at, registration_ref)).k AS district_key
  FROM days JOIN v ON v.received_at::DATE <= days.voting_date GROUP BY 1, 2
), t AS (
  SELECT DISTINCT passport_number, CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS voting_date
  FROM turnout_feed
)
SELECT voting_date, district_key, count(*)::BIGINT AS registered, count(t.passport_number)::BIGINT AS voted,
       count(t.passport_number) / count(*) AS rate
FROM latest LEFT JOIN t USING (passport_number, voting_date)
WHERE district_key IS NOT NULL GROUP BY 1, 2
