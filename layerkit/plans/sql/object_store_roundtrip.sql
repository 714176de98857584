SELECT * FROM brewery_landing
