SELECT postal_code, regexp_matches(postal_code, '[0-9]{5}-[0-9]{4}') AS fl_valid_postal_code, count(*) AS rows
FROM brewery_landing GROUP BY postal_code
