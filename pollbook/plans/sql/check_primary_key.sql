-- Repeated or NULL key values: registration passports and stored ids.
WITH v AS (SELECT DISTINCT registration_ref, passport_number FROM voter_feed),
keys AS (
  SELECT 'people_info' AS table_name, passport_number AS key_value, count(*)::BIGINT AS occurrences
  FROM v GROUP BY passport_number
  UNION ALL
  SELECT 'political_party', political_party_id, count(*)::BIGINT FROM political_party GROUP BY political_party_id
  UNION ALL
  SELECT 'candidates', candidates_id, count(*)::BIGINT FROM candidates GROUP BY candidates_id
)
SELECT table_name, key_value, occurrences FROM keys WHERE occurrences > 1 OR key_value IS NULL
