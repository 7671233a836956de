-- The 20 most frequent party name keys in result, volunteer and event feeds that match no
-- stored or filed party.
WITH sent AS (
  SELECT DISTINCT 'tally' AS feed, tally_ref AS ref, replace(upper(trim(party_name)), 'ẞ', 'SS') AS party_key
  FROM tally_feed WHERE party_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'volunteer', volunteer_ref, replace(upper(trim(party_name)), 'ẞ', 'SS')
  FROM volunteer_feed WHERE party_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'rally', rally_ref, replace(upper(trim(party_name)), 'ẞ', 'SS')
  FROM rally_feed WHERE party_name IS NOT NULL
), known AS (
  SELECT replace(upper(trim(name)), 'ẞ', 'SS') AS party_key FROM political_party
  UNION SELECT replace(upper(trim(party_name)), 'ẞ', 'SS') FROM campaign_feed
), counts AS (
  SELECT party_key, count(*)::BIGINT AS records FROM sent
  WHERE party_key NOT IN (SELECT party_key FROM known WHERE party_key IS NOT NULL)
  GROUP BY party_key
)
SELECT (row_number() OVER (ORDER BY records DESC, party_key))::INTEGER AS rank, party_key, records
FROM counts ORDER BY records DESC, party_key LIMIT 20
