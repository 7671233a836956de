-- Share of each year's donated money that the most generous 1% of bank books gave.
WITH d AS (
  SELECT DISTINCT donation_ref, bank_book_number, year(received_at)::INT AS year,
         CASE WHEN regexp_full_match(trim(amount_of_income), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(amount_of_income) AS DECIMAL(38, 18)) END AS amount
  FROM donation_feed
), books AS (
  SELECT year, bank_book_number, sum(amount) AS amount FROM d
  WHERE bank_book_number IS NOT NULL AND amount > 0 GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY amount DESC) AS place,
         ceil(count(*) OVER (PARTITION BY year) / 100)::BIGINT AS top_accounts
  FROM books
)
SELECT year, count(*)::BIGINT AS accounts, max(top_accounts) AS top_accounts, sum(amount)::DOUBLE AS total_amount,
       (sum(amount) FILTER (WHERE place <= top_accounts))::DOUBLE AS top_amount,
       (sum(amount) FILTER (WHERE place <= top_accounts))::DOUBLE / sum(amount)::DOUBLE AS share
FROM ranked GROUP BY year
