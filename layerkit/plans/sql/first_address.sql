SELECT id, address_1, street, address_2, address_3, coalesce(address_1, trim(street, ' '), address_2, address_3) AS valid_address
FROM brewery_landing
