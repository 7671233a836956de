-- All-or-nothing append of the filed candidates to a new store: the batch is every distinct
-- filing not stored yet by name and surname, first filing per name kept (filings without a
-- name all kept); one violating row rejects the whole batch.
WITH c AS (
  SELECT DISTINCT filing_ref, trim(candidate_name) AS name, trim(candidate_surname) AS surname,
         replace(upper(trim(candidate_name)), 'ẞ', 'SS') AS name_key,
         replace(upper(trim(candidate_surname)), 'ẞ', 'SS') AS surname_key, trim(gender) AS gender,
         CASE WHEN regexp_full_match(trim(date_of_birth), '\d{4}-\d{1,2}-\d{1,2}')
              THEN try_strptime(trim(date_of_birth), '%Y-%m-%d')::DATE END AS date_of_birth
  FROM campaign_feed),
fresh AS (
  SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM candidates s WHERE replace(upper(trim(s.name)), 'ẞ', 'SS') = c.name_key
                                 AND replace(upper(trim(s.surname)), 'ẞ', 'SS') = c.surname_key)),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name_key, surname_key ORDER BY filing_ref) AS rn
                 FROM fresh WHERE name_key IS NOT NULL AND surname_key IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT *, 1 FROM fresh WHERE name_key IS NULL OR surname_key IS NULL),
bad AS (
  SELECT count(*) AS n FROM batch
  WHERE name IS NULL OR length(name) > 20 OR surname IS NULL OR length(surname) > 20
     OR gender IS NULL OR gender NOT IN ('male', 'female') OR date_of_birth IS NULL)
SELECT 'candidates' AS table_name, n::BIGINT AS violations,
       (CASE WHEN n = 0 THEN (SELECT count(*) FROM batch) ELSE 0 END)::BIGINT AS appended
FROM bad
