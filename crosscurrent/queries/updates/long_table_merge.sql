SELECT entity_id, metric, period, value, 'kept' AS action, NULL::VARCHAR AS source
FROM observations_long
UNION ALL
SELECT entity_id, metric, period, value, 'inserted', source
FROM first_figures ANTI JOIN observations_long USING (entity_id, metric, period)
