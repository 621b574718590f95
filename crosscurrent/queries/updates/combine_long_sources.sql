WITH figures AS (
    SELECT entity_id, metric, period, value, 'long' AS origin FROM observations_long
    UNION SELECT entity_id, 'cheque_volume', period, cheque_volume, 'wide' FROM payments
    UNION SELECT entity_id, 'cheque_value', period, cheque_value, 'wide' FROM payments
    UNION SELECT entity_id, 'mobile_volume', period, mobile_volume, 'wide' FROM payments
    UNION SELECT entity_id, 'mobile_value', period, mobile_value, 'wide' FROM payments
    UNION SELECT entity_id, metric, period, value, 'records' FROM valid_records
)
SELECT entity_id, metric, period, value,
       bool_or(origin = 'long') AS in_long, bool_or(origin = 'wide') AS in_wide,
       bool_or(origin = 'records') AS in_records, count(*) OVER (PARTITION BY entity_id, metric, period) AS n_values
FROM figures
WHERE value IS NOT NULL
GROUP BY entity_id, metric, period, value
