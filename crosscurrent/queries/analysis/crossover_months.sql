SELECT entity_id, period AS crossover_month, cheque_value, mobile_value
FROM payments
WHERE mobile_value > cheque_value
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY period) <= 3
