SELECT *, count(*) AS copies FROM brewery_landing GROUP BY ALL
