-- Campaigns with the most votes in each election; ties all win.
-- Over the store that a full rebuild of all feeds leaves.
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
  FROM campaigns m JOIN parties p USING (political_party_id) JOIN cands k USING (candidates_id)),
street_in AS (SELECT DISTINCT address_ref, trim(street_name) AS street_name FROM address_feed),
streets AS (
  SELECT row_number() OVER (ORDER BY address_ref)::BIGINT AS street_id, street_name, replace(upper(trim(street_name)), 'ẞ', 'SS') AS name_key
  FROM (SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(street_name)), 'ẞ', 'SS') ORDER BY address_ref) AS rn FROM street_in
        WHERE street_name IS NOT NULL AND street_name <> '' AND length(street_name) <= 20) WHERE rn = 1),
city_in AS (SELECT DISTINCT address_ref, trim(city_name) AS city_name FROM address_feed),
cities AS (
  SELECT row_number() OVER (ORDER BY address_ref)::BIGINT AS city_id, city_name, replace(upper(trim(city_name)), 'ẞ', 'SS') AS name_key
  FROM (SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(city_name)), 'ẞ', 'SS') ORDER BY address_ref) AS rn FROM city_in
        WHERE city_name IS NOT NULL AND city_name <> '' AND length(city_name) <= 20) WHERE rn = 1),
di_in AS (
  SELECT DISTINCT address_ref, trim(district_name) AS district_name, replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key,
         trim(postcode_number) AS postcode_number, replace(upper(trim(city_name)), 'ẞ', 'SS') AS city_key FROM address_feed),
di_cand AS (
  SELECT address_ref, district_name, district_key, postcode_number, city_key FROM (
    SELECT *, row_number() OVER (PARTITION BY district_key ORDER BY address_ref) AS rn
    FROM di_in) WHERE rn = 1),
di_code AS (
  SELECT postcode_number, min(address_ref) AS first_ref FROM di_cand
  WHERE postcode_number IS NOT NULL GROUP BY postcode_number),
di_city AS (SELECT name_key AS city_key, count(*) AS n, min(city_id) AS city_id FROM cities GROUP BY 1),
districts AS (
  SELECT row_number() OVER (ORDER BY c.address_ref)::BIGINT AS district_id, c.district_name,
         c.postcode_number, m.city_id, c.district_key
  FROM di_cand c JOIN di_city m ON m.city_key = c.city_key AND m.n = 1
  LEFT JOIN di_code f ON f.postcode_number = c.postcode_number
  WHERE c.district_name IS NOT NULL AND c.district_name <> '' AND length(c.district_name) <= 20
    AND c.postcode_number IS NOT NULL AND c.postcode_number <> '' AND length(c.postcode_number) <= 20
    AND NOT coalesce(f.first_ref < c.address_ref, false)),
ds_in AS (
  SELECT DISTINCT address_ref, replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key, replace(upper(trim(street_name)), 'ẞ', 'SS') AS street_key
  FROM address_feed),
ds_pairs AS (
  SELECT d.district_id, s.street_id, min(a.address_ref) AS first_ref
  FROM ds_in a JOIN districts d ON d.district_key = a.district_key
  JOIN streets s ON s.name_key = a.street_key GROUP BY 1, 2),
district_streets AS (
  SELECT row_number() OVER (ORDER BY first_ref, district_id, street_id)::BIGINT AS district_street_id,
         district_id, street_id FROM ds_pairs),
ds_index AS (
  SELECT x.district_street_id, d.district_key, s.name_key AS street_key
  FROM district_streets x JOIN districts d USING (district_id) JOIN streets s USING (street_id)),
ad_in AS (
  SELECT DISTINCT address_ref, replace(upper(trim(district_name)), 'ẞ', 'SS') AS district_key, replace(upper(trim(street_name)), 'ẞ', 'SS') AS street_key,
         trim(building_number) AS building_number, trim(apartment_number) AS apartment_number
  FROM address_feed),
addresses AS (
  SELECT row_number() OVER (ORDER BY a.address_ref, x.district_street_id)::BIGINT AS registration_id,
         x.district_street_id, a.building_number, a.apartment_number
  FROM ad_in a JOIN ds_index x ON x.district_key = a.district_key AND x.street_key = a.street_key
  WHERE a.building_number IS NOT NULL AND length(a.building_number) <= 10
    AND a.apartment_number IS NOT NULL AND length(a.apartment_number) <= 10),
addr_keys AS (
  SELECT x.district_key, x.street_key, replace(upper(trim(r.building_number)), 'ẞ', 'SS') AS building_key,
         replace(upper(trim(r.apartment_number)), 'ẞ', 'SS') AS apartment_key, count(*) AS n, min(r.registration_id) AS registration_id
  FROM addresses r JOIN ds_index x USING (district_street_id) GROUP BY 1, 2, 3, 4),
po_in AS (
  SELECT DISTINCT poll_ref, replace(upper(trim(district_name)), 'ẞ', 'SS') AS dk, replace(upper(trim(street_name)), 'ẞ', 'SS') AS sk, replace(upper(trim(building_number)), 'ẞ', 'SS') AS bk, replace(upper(trim(apartment_number)), 'ẞ', 'SS') AS ak, CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS voting_date, number_of_people_who_voted,
         trim(type_of_votes) AS type_of_votes FROM poll_feed),
elections AS (
  SELECT row_number() OVER (ORDER BY q.poll_ref)::BIGINT AS elections_id, m.registration_id AS address_id,
         q.voting_date, q.number_of_people_who_voted, q.type_of_votes
  FROM po_in q JOIN addr_keys m ON m.district_key = q.dk AND m.street_key = q.sk AND m.building_key = q.bk AND m.apartment_key = q.ak AND m.n = 1
  WHERE q.voting_date > DATE '2000-01-01' AND q.number_of_people_who_voted IS NOT NULL
    AND (q.type_of_votes IS NULL OR q.type_of_votes IN ('online', 'graphic'))),
e_index AS (
  SELECT e.elections_id, x.district_key, x.street_key, e.voting_date
  FROM elections e JOIN addresses r ON r.registration_id = e.address_id JOIN ds_index x USING (district_street_id)),
ta AS (
  SELECT DISTINCT tally_ref, replace(upper(trim(party_name)), 'ẞ', 'SS') AS pk, replace(upper(trim(candidate_name)), 'ẞ', 'SS') AS cnk, replace(upper(trim(candidate_surname)), 'ẞ', 'SS') AS csk, replace(upper(trim(district_name)), 'ẞ', 'SS') AS dk, replace(upper(trim(street_name)), 'ẞ', 'SS') AS sk,
         CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(voting_date), '%Y-%m-%d')::DATE END AS vd, number_of_votes FROM tally_feed),
tp AS (
  SELECT m.political_campaign_id, e.elections_id, ta.tally_ref, ta.number_of_votes
  FROM ta JOIN camp_index m ON m.party_key = ta.pk AND (ta.cnk IS NULL OR m.cand_key = ta.cnk) AND (ta.csk IS NULL OR m.cand_surname_key = ta.csk)
  JOIN e_index e ON e.district_key = ta.dk AND e.street_key = ta.sk AND e.voting_date = ta.vd),
results AS (
  SELECT political_campaign_id, elections_id, number_of_votes AS number_of_votes_for_candidates FROM (
    SELECT *, row_number() OVER (PARTITION BY political_campaign_id, elections_id ORDER BY tally_ref) AS rn
    FROM tp) WHERE rn = 1),
top AS (SELECT elections_id, max(number_of_votes_for_candidates) AS votes FROM results GROUP BY 1),
winners AS (SELECT r.elections_id, r.political_campaign_id, r.number_of_votes_for_candidates AS votes
            FROM results r JOIN top t ON t.elections_id = r.elections_id AND t.votes = r.number_of_votes_for_candidates)
SELECT elections_id, political_campaign_id, votes,
       (count(*) OVER (PARTITION BY elections_id))::BIGINT AS tied
FROM winners
