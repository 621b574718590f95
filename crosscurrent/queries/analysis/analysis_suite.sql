WITH ahead AS (
    SELECT * FROM payments WHERE mobile_value > cheque_value
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY period) <= 3
)
SELECT entity_id, 'annual_growth' AS analysis, make_date(yr, 1, 1) AS period,
       unnest(['months_in_year', 'cheque_vol', 'mobile_vol', 'cheque_yoy_pct', 'mobile_yoy_pct']) AS figure,
       unnest([months_in_year, cheque_vol::DOUBLE, mobile_vol::DOUBLE, cheque_yoy_pct, mobile_yoy_pct]) AS amount
FROM yearly_growth
UNION ALL
SELECT entity_id, 'average_ticket', make_date(yr, 1, 1),
       unnest(['cheque_avg_baht', 'mobile_avg_baht']), unnest([cheque_avg_baht, mobile_avg_baht])
FROM yearly_tickets
UNION ALL
SELECT entity_id, 'volume_index', period, unnest(['cheque_idx', 'mobile_idx']), unnest([cheque_idx, mobile_idx])
FROM volume_indexes
UNION ALL
SELECT entity_id, 'crossover_months', period,
       unnest(['cheque_value', 'mobile_value']), unnest([cheque_value::DOUBLE, mobile_value::DOUBLE])
FROM ahead
