SELECT province, yr, (row_number() OVER (PARTITION BY province, yr ORDER BY change_pct, entity_id))::INT AS place,
       entity_id, cheque_vol, previous_vol, change_pct
FROM full_year_changes
WHERE cheque_vol < previous_vol
QUALIFY place <= 10
