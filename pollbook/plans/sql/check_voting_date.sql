-- Polls whose voting date is a real day on or before 2000-01-01.
WITH p AS (
  SELECT DISTINCT poll_ref,
         CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS voting_date
  FROM poll_feed
)
SELECT poll_ref, voting_date FROM p WHERE voting_date <= DATE '2000-01-01'
