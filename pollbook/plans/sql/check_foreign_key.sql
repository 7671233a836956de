-- Turnout passports never registered, and party names that no stored or filed party carries.
WITH known AS (
  SELECT replace(upper(trim(name)), 'ẞ', 'SS') AS k FROM political_party
  UNION SELECT replace(upper(trim(party_name)), 'ẞ', 'SS') FROM campaign_feed
)
SELECT DISTINCT 'turnout_feed' AS feed, turnout_ref AS record_ref, 'passport_number' AS column_name,
       CAST(passport_number AS VARCHAR) AS value
FROM turnout_feed t
WHERE passport_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM voter_feed v WHERE v.passport_number = t.passport_number)
UNION ALL
SELECT DISTINCT 'tally_feed', tally_ref, 'party_name', party_name FROM tally_feed
WHERE party_name IS NOT NULL
  AND replace(upper(trim(party_name)), 'ẞ', 'SS') NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
UNION ALL
SELECT DISTINCT 'volunteer_feed', volunteer_ref, 'party_name', party_name FROM volunteer_feed
WHERE party_name IS NOT NULL
  AND replace(upper(trim(party_name)), 'ẞ', 'SS') NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
UNION ALL
SELECT DISTINCT 'rally_feed', rally_ref, 'party_name', party_name FROM rally_feed
WHERE party_name IS NOT NULL
  AND replace(upper(trim(party_name)), 'ẞ', 'SS') NOT IN (SELECT k FROM known WHERE k IS NOT NULL)
