-- Feed values whose trimmed length exceeds the model column they fill.
WITH vals AS (
  SELECT 'donation_feed' AS feed, donation_ref AS record_ref, 'donor_name' AS column_name, donor_name AS v, 20 AS lim FROM donation_feed
  UNION ALL SELECT 'donation_feed', donation_ref, 'donor_surname', donor_surname, 20 FROM donation_feed
  UNION ALL SELECT 'campaign_feed', filing_ref, 'party_name', party_name, 45 FROM campaign_feed
  UNION ALL SELECT 'campaign_feed', filing_ref, 'candidate_name', candidate_name, 20 FROM campaign_feed
  UNION ALL SELECT 'campaign_feed', filing_ref, 'candidate_surname', candidate_surname, 20 FROM campaign_feed
  UNION ALL SELECT 'address_feed', address_ref, 'city_name', city_name, 20 FROM address_feed
  UNION ALL SELECT 'address_feed', address_ref, 'district_name', district_name, 20 FROM address_feed
  UNION ALL SELECT 'address_feed', address_ref, 'postcode_number', postcode_number, 20 FROM address_feed
  UNION ALL SELECT 'address_feed', address_ref, 'street_name', street_name, 20 FROM address_feed
  UNION ALL SELECT 'address_feed', address_ref, 'building_number', building_number, 10 FROM address_feed
  UNION ALL SELECT 'address_feed', address_ref, 'apartment_number', apartment_number, 10 FROM address_feed
  UNION ALL SELECT 'voter_feed', registration_ref, 'name', name, 20 FROM voter_feed
  UNION ALL SELECT 'voter_feed', registration_ref, 'surname', surname, 20 FROM voter_feed
  UNION ALL SELECT 'volunteer_feed', volunteer_ref, 'name', name, 20 FROM volunteer_feed
  UNION ALL SELECT 'volunteer_feed', volunteer_ref, 'surname', surname, 20 FROM volunteer_feed
  UNION ALL SELECT 'volunteer_feed', volunteer_ref, 'phone_number', phone_number, 20 FROM volunteer_feed
)
SELECT DISTINCT feed, record_ref, column_name, length(trim(v))::INTEGER AS length
FROM vals WHERE v IS NOT NULL AND length(trim(v)) > lim
