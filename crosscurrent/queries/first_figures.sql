-- The first valid record of each figure in file order.
SELECT *
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY entity_id, metric, period ORDER BY source, pos) = 1
