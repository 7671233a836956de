-- Parties, candidates and campaigns from filings: appended and rejected or unresolved records.
-- Into a new store holding only the reference parties and candidates.
WITH
c_in AS (
  SELECT DISTINCT filing_ref, trim(party_name) AS party_name, replace(upper(trim(party_name)), 'ẞ', 'SS') AS party_key,
         trim(candidate_name) AS cand_name, trim(candidate_surname) AS cand_surname,
         replace(upper(trim(candidate_name)), 'ẞ', 'SS') AS cand_key, replace(upper(trim(candidate_surname)), 'ẞ', 'SS') AS cand_surname_key,
         trim(gender) AS gender, CASE WHEN regexp_full_match(trim(date_of_birth), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(date_of_birth), '%Y-%m-%d')::DATE END AS date_of_birth FROM campaign_feed),
new_parties AS (
  SELECT (SELECT max(political_party_id) FROM political_party) + row_number() OVER (ORDER BY filing_ref)
           AS political_party_id, party_name AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY filing_ref) AS rn FROM c_in
        WHERE party_name IS NOT NULL AND length(party_name) <= 45
          AND party_key NOT IN (SELECT replace(upper(trim(name)), 'ẞ', 'SS') FROM political_party)) WHERE rn = 1),
parties AS (
  SELECT political_party_id, replace(upper(trim(name)), 'ẞ', 'SS') AS party_key FROM political_party
  UNION ALL SELECT political_party_id, replace(upper(trim(name)), 'ẞ', 'SS') FROM new_parties),
new_candidates AS (
  SELECT (SELECT max(candidates_id) FROM candidates) + row_number() OVER (ORDER BY filing_ref) AS candidates_id,
         cand_name AS name, cand_surname AS surname, gender, date_of_birth
  FROM (SELECT *, row_number() OVER (PARTITION BY cand_key, cand_surname_key ORDER BY filing_ref) AS rn
        FROM c_in c
        WHERE cand_name IS NOT NULL AND length(cand_name) <= 20 AND cand_surname IS NOT NULL
          AND length(cand_surname) <= 20 AND gender IN ('male', 'female') AND date_of_birth IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM candidates s
                          WHERE replace(upper(trim(s.name)), 'ẞ', 'SS') = c.cand_key AND replace(upper(trim(s.surname)), 'ẞ', 'SS') = c.cand_surname_key))
  WHERE rn = 1),
cands AS (
  SELECT candidates_id, replace(upper(trim(name)), 'ẞ', 'SS') AS cand_key, replace(upper(trim(surname)), 'ẞ', 'SS') AS cand_surname_key FROM candidates
  UNION ALL SELECT candidates_id, replace(upper(trim(name)), 'ẞ', 'SS'), replace(upper(trim(surname)), 'ẞ', 'SS') FROM new_candidates),
camp_pairs AS (
  SELECT p.political_party_id, k.candidates_id, min(c.filing_ref) AS first_ref
  FROM c_in c JOIN parties p ON p.party_key = c.party_key
  JOIN cands k ON k.cand_key = c.cand_key AND k.cand_surname_key = c.cand_surname_key
  GROUP BY 1, 2),
campaigns AS (
  SELECT row_number() OVER (ORDER BY first_ref, political_party_id, candidates_id)::BIGINT AS political_campaign_id,
         political_party_id, candidates_id FROM camp_pairs),
camp_index AS (
  SELECT m.political_campaign_id, p.party_key, k.cand_key, k.cand_surname_key
  FROM campaigns m JOIN parties p USING (political_party_id) JOIN cands k USING (candidates_id))
SELECT 'political_party' AS table_name, (SELECT count(*) FROM new_parties)::BIGINT AS appended_rows,
       (SELECT count(*) FROM c_in WHERE party_name IS NULL OR length(party_name) > 45)::BIGINT AS rejected_rows
UNION ALL
SELECT 'candidates', (SELECT count(*) FROM new_candidates)::BIGINT,
       (SELECT count(*) FROM c_in
        WHERE cand_name IS NULL OR length(cand_name) > 20 OR cand_surname IS NULL OR length(cand_surname) > 20
           OR gender IS NULL OR gender NOT IN ('male', 'female') OR date_of_birth IS NULL)::BIGINT
UNION ALL
SELECT 'political_campaign', (SELECT count(*) FROM campaigns)::BIGINT,
       (SELECT count(*) FROM c_in c
        WHERE NOT EXISTS (SELECT 1 FROM parties p WHERE p.party_key = c.party_key)
           OR NOT EXISTS (SELECT 1 FROM cands k WHERE k.cand_key = c.cand_key
                                                 AND k.cand_surname_key = c.cand_surname_key))::BIGINT
