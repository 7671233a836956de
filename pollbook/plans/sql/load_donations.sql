-- Each new income linked to the one donor with its bank book and a positive amount.
-- First run: the store holds only the reference parties and candidates.
WITH
d_in AS (
  SELECT DISTINCT donation_ref, bank_book_number, trim(donor_name) AS name,
         trim(donor_surname) AS surname, trim(type_of_donor) AS type_of_donor FROM donation_feed),
d_ok AS (
  SELECT * FROM d_in
  WHERE bank_book_number IS NOT NULL AND name IS NOT NULL AND length(name) <= 20
    AND (surname IS NULL OR length(surname) <= 20) AND type_of_donor IN ('individual', 'legal entity')),
d_new AS (
  SELECT donation_ref, bank_book_number, name, surname, type_of_donor FROM (
    SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(name)), 'ẞ', 'SS'), replace(upper(trim(surname)), 'ẞ', 'SS') ORDER BY donation_ref) AS rn
    FROM d_ok WHERE type_of_donor = 'individual' AND surname IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT donation_ref, bank_book_number, name, surname, type_of_donor FROM d_ok
  WHERE type_of_donor = 'individual' AND surname IS NULL
  UNION ALL
  SELECT donation_ref, bank_book_number, name, surname, type_of_donor FROM (
    SELECT *, row_number() OVER (PARTITION BY replace(upper(trim(name)), 'ẞ', 'SS') ORDER BY donation_ref) AS rn
    FROM d_ok WHERE type_of_donor = 'legal entity') WHERE rn = 1),
donors AS (
  SELECT row_number() OVER (ORDER BY donation_ref)::BIGINT AS campaign_donors_id, bank_book_number,
         name, surname, type_of_donor FROM d_new),
incomes AS (
  SELECT row_number() OVER (ORDER BY donation_ref)::BIGINT AS finances_income_id, type_of_income, donation_ref
  FROM (SELECT DISTINCT donation_ref, trim(type_of_income) AS type_of_income FROM donation_feed)
  WHERE type_of_income IN ('cash', 'sending money')),
dk AS (SELECT bank_book_number, count(*) AS n, min(campaign_donors_id) AS donor_id FROM donors GROUP BY 1),
dd AS (SELECT DISTINCT donation_ref, bank_book_number, trim(amount_of_income) AS amt FROM donation_feed)
SELECT i.finances_income_id AS financial_income_id, k.donor_id AS campaign_donor_id,
       TRY_CAST(dd.amt AS FLOAT) AS amount_of_income
FROM incomes i JOIN dd USING (donation_ref) JOIN dk k ON k.bank_book_number = dd.bank_book_number AND k.n = 1
WHERE regexp_full_match(dd.amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND TRY_CAST(dd.amt AS DECIMAL(38, 18)) > 0
  AND TRY_CAST(dd.amt AS FLOAT) > 0
