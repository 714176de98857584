SELECT * FROM brewery_landing WHERE id <> '' AND name <> ''
