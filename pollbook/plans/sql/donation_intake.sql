-- Donors, incomes and donations from the donation feed: appended and rejected or unresolved records.
-- Into a new store holding only the reference parties and candidates.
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
dd AS (SELECT DISTINCT donation_ref, bank_book_number, trim(amount_of_income) AS amt FROM donation_feed),
linked AS (
  SELECT i.finances_income_id, dd.amt, coalesce(k.n, 0) AS n,
         CASE WHEN regexp_full_match(dd.amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(dd.amt AS DECIMAL(38, 18)) END AS exact,
         CASE WHEN regexp_full_match(dd.amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(dd.amt AS FLOAT) END AS amount
  FROM incomes i JOIN dd USING (donation_ref) LEFT JOIN dk k ON k.bank_book_number = dd.bank_book_number)
SELECT 'campaign_donors' AS table_name, (SELECT count(*) FROM donors)::BIGINT AS appended_rows,
       (SELECT count(*) FROM d_in
        WHERE bank_book_number IS NULL OR name IS NULL OR length(name) > 20
           OR coalesce(length(surname) > 20, false)
           OR type_of_donor IS NULL OR type_of_donor NOT IN ('individual', 'legal entity'))::BIGINT AS rejected_rows
UNION ALL
SELECT 'finances_income', (SELECT count(*) FROM incomes)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT donation_ref, trim(type_of_income) AS t FROM donation_feed)
        WHERE t IS NULL OR t NOT IN ('cash', 'sending money'))::BIGINT
UNION ALL
SELECT 'finances_campaign_donors',
       (SELECT count(*) FROM linked WHERE n = 1 AND exact > 0 AND amount > 0)::BIGINT,
       (SELECT count(*) FROM linked WHERE NOT (n = 1 AND coalesce(exact > 0 AND amount > 0, false)))::BIGINT
