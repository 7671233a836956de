-- The ten bank books with the largest valid totals and their share of all money given.
WITH d AS (
  SELECT DISTINCT donation_ref, bank_book_number,
         CASE WHEN regexp_full_match(trim(amount_of_income), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(amount_of_income) AS DECIMAL(38, 18)) END AS amount
  FROM donation_feed
), totals AS (
  SELECT bank_book_number, sum(amount) AS total
  FROM d WHERE bank_book_number IS NOT NULL AND amount > 0 GROUP BY bank_book_number
)
SELECT (row_number() OVER (ORDER BY total DESC, bank_book_number))::INTEGER AS rank,
       bank_book_number, total::DOUBLE AS total_amount,
       total::DOUBLE / (SELECT sum(total)::DOUBLE FROM totals) AS share
FROM totals ORDER BY total DESC, bank_book_number LIMIT 10
