-- Pairs of valid shifts of one volunteer name key whose intervals overlap.
WITH s AS (
  SELECT DISTINCT shift_ref,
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
), v AS (SELECT * FROM s WHERE end_time > start_time)
SELECT a.shift_ref AS shift_ref_a, b.shift_ref AS shift_ref_b, a.name_key, a.surname_key,
       (epoch(least(a.end_time, b.end_time)) - epoch(greatest(a.start_time, b.start_time))) / 60.0
         AS overlap_minutes
FROM v a JOIN v b
  ON a.name_key = b.name_key AND a.surname_key = b.surname_key AND a.shift_ref < b.shift_ref
 AND a.start_time < b.end_time AND b.start_time < a.end_time
