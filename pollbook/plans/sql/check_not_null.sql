-- Feed records that leave a column filling a NOT NULL model column NULL.
WITH hits AS (
  SELECT 'donation_feed' AS feed, donation_ref AS record_ref, c AS column_name FROM donation_feed,
    (VALUES ('bank_book_number'), ('donor_name'), ('type_of_donor'), ('type_of_income'), ('amount_of_income')) v(c)
  WHERE (c = 'bank_book_number' AND bank_book_number IS NULL) OR (c = 'donor_name' AND donor_name IS NULL)
     OR (c = 'type_of_donor' AND type_of_donor IS NULL) OR (c = 'type_of_income' AND type_of_income IS NULL)
     OR (c = 'amount_of_income' AND amount_of_income IS NULL)
  UNION ALL
  SELECT 'campaign_feed', filing_ref, c FROM campaign_feed,
    (VALUES ('party_name'), ('candidate_name'), ('candidate_surname'), ('gender'), ('date_of_birth')) v(c)
  WHERE (c = 'party_name' AND party_name IS NULL) OR (c = 'candidate_name' AND candidate_name IS NULL)
     OR (c = 'candidate_surname' AND candidate_surname IS NULL) OR (c = 'gender' AND gender IS NULL)
     OR (c = 'date_of_birth' AND date_of_birth IS NULL)
  UNION ALL
  SELECT 'address_feed', address_ref, c FROM address_feed,
    (VALUES ('city_name'), ('district_name'), ('postcode_number'), ('street_name'), ('building_number'), ('apartment_number')) v(c)
  WHERE (c = 'city_name' AND city_name IS NULL) OR (c = 'district_name' AND district_name IS NULL)
     OR (c = 'postcode_number' AND postcode_number IS NULL) OR (c = 'street_name' AND street_name IS NULL)
     OR (c = 'building_number' AND building_number IS NULL) OR (c = 'apartment_number' AND apartment_number IS NULL)
  UNION ALL
  SELECT 'voter_feed', registration_ref, c FROM voter_feed,
    (VALUES ('passport_number'), ('name'), ('surname'), ('date_of_birth'), ('gender')) v(c)
  WHERE (c = 'passport_number' AND passport_number IS NULL) OR (c = 'name' AND name IS NULL)
     OR (c = 'surname' AND surname IS NULL) OR (c = 'date_of_birth' AND date_of_birth IS NULL)
     OR (c = 'gender' AND gender IS NULL)
  UNION ALL
  SELECT 'poll_feed', poll_ref, c FROM poll_feed, (VALUES ('voting_date'), ('number_of_people_who_voted')) v(c)
  WHERE (c = 'voting_date' AND voting_date IS NULL)
     OR (c = 'number_of_people_who_voted' AND number_of_people_who_voted IS NULL)
  UNION ALL
  SELECT 'volunteer_feed', volunteer_ref, c FROM volunteer_feed,
    (VALUES ('name'), ('surname'), ('date_of_birth'), ('gender')) v(c)
  WHERE (c = 'name' AND name IS NULL) OR (c = 'surname' AND surname IS NULL)
     OR (c = 'date_of_birth' AND date_of_birth IS NULL) OR (c = 'gender' AND gender IS NULL)
  UNION ALL
  SELECT 'shift_feed', shift_ref, c FROM shift_feed, (VALUES ('start_time'), ('end_time')) v(c)
  WHERE (c = 'start_time' AND start_time IS NULL) OR (c = 'end_time' AND end_time IS NULL)
)
SELECT DISTINCT feed, record_ref, column_name FROM hits
