-- Turnout records that arrived more than 30 days after their voting day.
WITH t AS (
  SELECT DISTINCT turnout_ref, recorded_at,
         CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS voting_date
  FROM turnout_feed
)
SELECT turnout_ref, voting_date, recorded_at,
       date_diff('day', voting_date, recorded_at::DATE)::INTEGER AS days_late
FROM t WHERE voting_date IS NOT NULL AND date_diff('day', voting_date, recorded_at::DATE) > 30
