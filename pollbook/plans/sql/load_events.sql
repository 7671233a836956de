-- Events from the rally feed into an empty events table.
-- First run: the store holds only the reference parties and candidates.
WITH
rf AS (
  SELECT DISTINCT rally_ref, trim(type_of_event) AS type_of_event, number_of_spectators,
         number_of_mentions_on_social_networks, number_of_mentions_on_television,
         date_of_events AS date_text, CASE WHEN regexp_full_match(trim(date_of_events), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(date_of_events), '%Y-%m-%d')::DATE END AS date_of_events, replace(upper(trim(party_name)), 'ẞ', 'SS') AS pk, replace(upper(trim(candidate_name)), 'ẞ', 'SS') AS cnk, replace(upper(trim(candidate_surname)), 'ẞ', 'SS') AS csk FROM rally_feed),
events AS (
  SELECT row_number() OVER (ORDER BY rally_ref)::BIGINT AS events_id, type_of_event, number_of_spectators,
         number_of_mentions_on_social_networks, number_of_mentions_on_television, date_of_events
  FROM rf WHERE (type_of_event IS NULL OR type_of_event IN ('online', 'offline'))
    AND (date_text IS NULL OR date_of_events IS NOT NULL))
SELECT events_id, type_of_event, number_of_spectators, number_of_mentions_on_social_networks, number_of_mentions_on_television, date_of_events FROM events
