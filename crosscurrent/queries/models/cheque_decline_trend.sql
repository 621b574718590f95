WITH points AS (
    SELECT entity_id, date_diff('month', DATE '2014-01-01', period) AS t, ln(cheque_volume::DOUBLE) AS y
    FROM payments
    WHERE cheque_volume > 0
)
SELECT entity_id, count(*) AS n_points, 100 * (exp(12 * regr_slope(y, t)) - 1) AS annual_pct,
       CASE WHEN regr_slope(y, t) < -0.000001 THEN ln(0.5) / (12 * regr_slope(y, t)) END AS half_life_years,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, t) END AS r_squared
FROM points
GROUP BY entity_id
HAVING count(DISTINCT t) >= 24
