SELECT entity_id, metric, period, value, source, pos, n_duplicates
FROM first_figures
JOIN (SELECT entity_id, metric, period, count(*) - 1 AS n_duplicates FROM valid_records GROUP BY ALL)
USING (entity_id, metric, period)
