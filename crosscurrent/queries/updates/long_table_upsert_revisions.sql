SELECT entity_id, metric, period, coalesce(fetched.value, held.value) AS value,
       held.value AS previous_value, fetched_at,
       CASE WHEN held.value IS NULL THEN 'inserted'
            WHEN fetched.value <> held.value THEN 'updated'
            ELSE 'unchanged' END AS action
FROM observations_long held FULL JOIN latest_figures fetched USING (entity_id, metric, period)
