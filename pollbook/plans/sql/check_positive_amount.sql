-- Donations whose amount is a number but not above zero, as a 4-byte float.
WITH d AS (
  SELECT DISTINCT donation_ref, trim(amount_of_income) AS t FROM donation_feed
  WHERE regexp_full_match(trim(amount_of_income), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT donation_ref, CAST(t AS FLOAT) AS amount FROM d WHERE CAST(t AS DECIMAL(38, 18)) <= 0
