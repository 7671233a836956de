-- One income per donation record with a valid income type.
-- First run: the store holds only the reference parties and candidates.
WITH
incomes AS (
  SELECT row_number() OVER (ORDER BY donation_ref)::BIGINT AS finances_income_id, type_of_income, donation_ref
  FROM (SELECT DISTINCT donation_ref, trim(type_of_income) AS type_of_income FROM donation_feed)
  WHERE type_of_income IN ('cash', 'sending money'))
SELECT finances_income_id, type_of_income, donation_ref FROM incomes
