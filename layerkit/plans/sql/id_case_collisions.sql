SELECT lower(trim(id, ' ')) AS id_normalised, count(DISTINCT id) AS variants, count(*) AS rows
FROM brewery_landing WHERE id IS NOT NULL AND trim(id, ' ') <> '' GROUP BY 1 HAVING count(DISTINCT id) >= 2
