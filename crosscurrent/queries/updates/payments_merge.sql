WITH blanks_filled AS (
    SELECT entity_id, period, count(*)::INT AS n_cells,
           max(value) FILTER (metric = 'cheque_volume') AS new_cheque_volume,
           max(value) FILTER (metric = 'cheque_value') AS new_cheque_value,
           max(value) FILTER (metric = 'mobile_volume') AS new_mobile_volume,
           max(value) FILTER (metric = 'mobile_value') AS new_mobile_value
    FROM first_figures LEFT JOIN payments USING (entity_id, period)
    WHERE (metric = 'cheque_volume' AND cheque_volume IS NULL) OR (metric = 'cheque_value' AND cheque_value IS NULL)
       OR (metric = 'mobile_volume' AND mobile_volume IS NULL) OR (metric = 'mobile_value' AND mobile_value IS NULL)
    GROUP BY ALL
)
SELECT entity_id, period,
       coalesce(cheque_volume, new_cheque_volume) AS cheque_volume,
       coalesce(cheque_value, new_cheque_value) AS cheque_value,
       coalesce(mobile_volume, new_mobile_volume) AS mobile_volume,
       coalesce(mobile_value, new_mobile_value) AS mobile_value,
       coalesce(n_cells, 0) AS cells_filled, payments.period IS NULL AS is_new
FROM payments FULL JOIN blanks_filled USING (entity_id, period)
