-- Shifts and hours per volunteer name key and kind of shift.
WITH s AS (
  SELECT DISTINCT shift_ref, trim(shift_kind) AS shift_kind,
         replace(upper(trim(volunteer_name)), 'ẞ', 'SS') AS name_key,
         replace(upper(trim(volunteer_surname)), 'ẞ', 'SS') AS surname_key,
         CASE WHEN regexp_full_match(trim(start_time), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}')
                THEN try_strptime(trim(start_time), '%Y-%m-%d %H:%M')
              WHEN regexp_full_match(trim(start_time), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}')
                THEN try_strptime(trim(start_time), '%Y-%m-%d %H:%M:%S') END AS start_time,
         CASE WHEN regexp_full_match(trim(end_time), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}')
                THEN try_strptime(trim(end_time), '%Y-%m-%d %H:%M')
              WHEN regexp_full_match(trim(end_time), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}')
                THEN try_strptime(trim(end_time), '%Y-%m-%d %H:%M:%S') END AS end_time
  FROM shift_feed
)
SELECT name_key, surname_key, shift_kind, count(*)::BIGINT AS shifts,
       sum(epoch(end_time) - epoch(start_time)) / 3600.0 AS hours
FROM s WHERE end_time > start_time
GROUP BY 1, 2, 3
