-- Streets named in the address feed.
-- First run: the store holds only the reference parties and candidates.
WITH
street_in AS (SELECT DISTINCT address_ref, trim(street_name) AS street_name FROM address_feed),
streets AS (
  SELECT row_number() OVER (ORDER BY address_ref)::BIGINT AS street_id, street_name, replace(upper(trim(street_name)), 'ẞ', 'SS') AS name_key
  FROM (SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(street_name)), 'ẞ', 'SS') ORDER BY address_ref) AS rn FROM street_in
        WHERE street_name IS NOT NULL AND street_name <> '' AND length(street_name) <= 20) WHERE rn = 1)
SELECT street_id, street_name FROM streets
