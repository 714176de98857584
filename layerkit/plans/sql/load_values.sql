-- One row per (id, load) of non-NULL ids whose rows for the load all agree.
SELECT id, ingestion_timestamp, min({'id': id, 'name': name, 'brewery_type': brewery_type, 'address_1': address_1, 'address_2': address_2, 'address_3': address_3, 'city': city, 'state_province': state_province, 'postal_code': postal_code, 'country': country, 'longitude': longitude, 'latitude': latitude, 'phone': phone, 'website_url': website_url, 'state': state, 'street': street}) AS vals
FROM brewery_landing WHERE id IS NOT NULL
GROUP BY id, ingestion_timestamp
HAVING count(DISTINCT (id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street)) = 1
