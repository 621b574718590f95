SELECT entity_id, period, cheque_value, mobile_value, period IS NOT DISTINCT FROM crossed_on AS is_crossover
FROM payments
LEFT JOIN (SELECT entity_id, min(period) AS crossed_on FROM payments WHERE mobile_value > cheque_value GROUP BY ALL)
USING (entity_id)
