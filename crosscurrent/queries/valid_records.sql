-- Each valid record once.
SELECT DISTINCT entity_id, metric, period, value, source, pos, fetched_at
FROM parsed_records
WHERE period IS NOT NULL AND value IS NOT NULL
