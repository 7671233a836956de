-- Case-sensitive repeats of party names, and postcodes shared by several districts.
SELECT 'political_party' AS table_name, 'name' AS column_name, name AS value, count(*)::BIGINT AS owners
FROM political_party WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'district', 'postcode_number', trim(postcode_number),
       count(DISTINCT replace(upper(trim(district_name)), 'ẞ', 'SS'))::BIGINT
FROM address_feed WHERE postcode_number IS NOT NULL AND district_name IS NOT NULL
GROUP BY trim(postcode_number)
HAVING count(DISTINCT replace(upper(trim(district_name)), 'ẞ', 'SS')) > 1
