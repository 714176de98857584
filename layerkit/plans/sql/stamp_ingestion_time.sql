SELECT response_id, position, TIMESTAMPTZ '2025-12-15 23:30:00+00' AS ingestion_timestamp, DATE '2025-12-15' AS ingestion_date
FROM (@usable_elements@) x
