-- Valid donations per bank book: count, exact total, first and last receipt.
WITH d AS (
  SELECT DISTINCT donation_ref, bank_book_number, received_at,
         CASE WHEN regexp_full_match(trim(amount_of_income), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(amount_of_income) AS DECIMAL(38, 18)) END AS amount
  FROM donation_feed
)
SELECT bank_book_number, count(*)::BIGINT AS donations, sum(amount)::DOUBLE AS total_amount,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM d WHERE bank_book_number IS NOT NULL AND amount > 0
GROUP BY bank_book_number
