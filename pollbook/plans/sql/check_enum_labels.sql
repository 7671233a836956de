-- Non-NULL feed values that, trimmed, are not one of their column's labels.
WITH vals AS (
  SELECT 'donation_feed' AS feed, donation_ref AS record_ref, 'type_of_donor' AS column_name, trim(type_of_donor) AS value,
         trim(type_of_donor) IN ('individual', 'legal entity') AS ok FROM donation_feed
  UNION ALL SELECT 'donation_feed', donation_ref, 'type_of_income', trim(type_of_income),
         trim(type_of_income) IN ('cash', 'sending money') FROM donation_feed
  UNION ALL SELECT 'campaign_feed', filing_ref, 'gender', trim(gender), trim(gender) IN ('male', 'female') FROM campaign_feed
  UNION ALL SELECT 'voter_feed', registration_ref, 'gender', trim(gender), trim(gender) IN ('male', 'female') FROM voter_feed
  UNION ALL SELECT 'volunteer_feed', volunteer_ref, 'gender', trim(gender), trim(gender) IN ('male', 'female') FROM volunteer_feed
  UNION ALL SELECT 'poll_feed', poll_ref, 'type_of_votes', trim(type_of_votes),
         trim(type_of_votes) IN ('online', 'graphic') FROM poll_feed
  UNION ALL SELECT 'rally_feed', rally_ref, 'type_of_event', trim(type_of_event),
         trim(type_of_event) IN ('online', 'offline') FROM rally_feed
)
SELECT DISTINCT feed, record_ref, column_name, value FROM vals WHERE value IS NOT NULL AND NOT ok
