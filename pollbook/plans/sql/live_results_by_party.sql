-- Votes per election day and party after all tallies, with the latest report of each count.
WITH t AS (
  SELECT *, upper(replace(trim(party_name, E' \t\n\r\f\v'), 'ß', 'SS')) AS party_key,
         upper(replace(trim(candidate_name, E' \t\n\r\f\v'), 'ß', 'SS')) AS cand,
         upper(replace(trim(candidate_surname, E' \t\n\r\f\v'), 'ß', 'SS')) AS surname,
         upper(replace(trim(district_name, E' \t\n\r\f\v'), 'ß', 'SS')) AS district,
         upper(replace(trim(street_name, E' \t\n\r\f\v'), 'ß', 'SS')) AS street,
         CASE WHEN regexp_full_match(trim(voting_date), '\d{4}-\d{1,2}-\d{1,2}') THEN TRY_CAST(trim(voting_date) AS DATE) END AS day
  FROM tally_feed
), latest AS (
  SELECT day, party_key, district, street, number_of_votes FROM t
  WHERE day IS NOT NULL AND party_key IS NOT NULL AND district IS NOT NULL AND street IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, party_key, cand, surname, district, street ORDER BY reported_at DESC, tally_ref DESC) = 1
)
SELECT day AS voting_date, party_key, count(DISTINCT (district, street)) AS polls, coalesce(sum(number_of_votes), 0)::BIGINT AS votes
FROM latest GROUP BY ALL
