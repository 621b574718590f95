-- The most recently fetched valid record of each figure.
SELECT *
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY entity_id, metric, period ORDER BY fetched_at DESC, source, pos) = 1
