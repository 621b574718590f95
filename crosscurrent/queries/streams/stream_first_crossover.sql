SELECT entity_id, period AS crossover_month, cheque.value AS cheque_value, mobile.value AS mobile_value
FROM first_figures cheque JOIN first_figures mobile USING (entity_id, period)
WHERE cheque.metric = 'cheque_value' AND mobile.metric = 'mobile_value' AND mobile.value > cheque.value
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY period) = 1
