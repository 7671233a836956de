-- Events, audience and mentions per party name key of the event feed.
WITH r AS (
  SELECT DISTINCT rally_ref, replace(upper(trim(party_name)), 'ẞ', 'SS') AS party_key,
         number_of_spectators, number_of_mentions_on_social_networks,
         number_of_mentions_on_television
  FROM rally_feed WHERE party_name IS NOT NULL
)
SELECT party_key, count(*)::BIGINT AS events,
       coalesce(sum(number_of_spectators), 0)::BIGINT AS spectators,
       coalesce(sum(number_of_mentions_on_social_networks), 0)::BIGINT AS social_mentions,
       coalesce(sum(number_of_mentions_on_television), 0)::BIGINT AS tv_mentions
FROM r GROUP BY party_key
