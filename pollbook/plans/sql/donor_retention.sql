-- Donors of each first year who gave again in later years, with what they gave.
WITH d AS (
  SELECT DISTINCT donation_ref, bank_book_number AS book, year(received_at)::INT AS year,
         CASE WHEN regexp_full_match(trim(amount_of_income), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(amount_of_income) AS DECIMAL(38, 18)) END AS amount
  FROM donation_feed
), counted AS (
  SELECT *, min(year) OVER (PARTITION BY book) AS first_year FROM d WHERE book IS NOT NULL AND amount > 0
), groups AS (
  SELECT first_year, count(DISTINCT book) AS donors FROM counted GROUP BY ALL
), years AS (
  SELECT first_year, donors, unnest(range(first_year, (SELECT max(year) FROM counted) + 1))::INT AS year FROM groups
)
SELECT first_year, y.year, any_value(donors)::BIGINT AS donors, count(DISTINCT book)::BIGINT AS gave,
       count(DISTINCT book) / any_value(donors) AS rate, coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM years y LEFT JOIN counted c USING (first_year, year) GROUP BY first_year, y.year
