SELECT DISTINCT entity_id, metric, source, pos, period, value,
       CASE WHEN period IS NULL AND value IS NULL THEN 'both'
            WHEN period IS NULL THEN 'period'
            WHEN value IS NULL THEN 'value' END AS reject_reason
FROM parsed_records
