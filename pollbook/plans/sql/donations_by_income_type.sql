-- Valid donations per income type, donor type and year received.
WITH d AS (
  SELECT DISTINCT donation_ref, trim(type_of_income) AS type_of_income,
         trim(type_of_donor) AS type_of_donor, received_at,
         CASE WHEN regexp_full_match(trim(amount_of_income), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(amount_of_income) AS DECIMAL(38, 18)) END AS amount
  FROM donation_feed
)
SELECT type_of_income, type_of_donor, year(received_at)::INTEGER AS year,
       count(*)::BIGINT AS donations, sum(amount)::DOUBLE AS total_amount
FROM d
WHERE type_of_income IN ('cash', 'sending money') AND type_of_donor IN ('individual', 'legal entity')
  AND amount > 0
GROUP BY 1, 2, 3
