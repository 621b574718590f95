WITH recent AS (
    SELECT entity_id, period, date_diff('month', DATE '2014-01-01', period) AS t,
           ln(mobile_value::DOUBLE / cheque_value::DOUBLE) AS y, mobile_value <= cheque_value AS behind
    FROM payments
    WHERE cheque_value > 0 AND mobile_value > 0
    QUALIFY t > max(t) OVER (PARTITION BY entity_id) - 36
)
SELECT entity_id, max(period) AS last_period, count(*) AS n_points, regr_slope(y, t) AS monthly_slope,
       CASE WHEN regr_slope(y, t) > 0.000001
            THEN greatest(0, -regr_intercept(y, t) / regr_slope(y, t) - max(t)) END AS months_to_crossover
FROM recent
GROUP BY entity_id
HAVING arg_max(behind, period) AND count(DISTINCT t) >= 12
