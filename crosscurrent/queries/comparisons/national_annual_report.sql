WITH years AS (
    SELECT year(period) AS yr, count(DISTINCT month(period)) AS months_in_year,
           sum(cheque_volume) AS cheque_vol, sum(mobile_volume) AS mobile_vol,
           (sum(cheque_volume) * 1000000)::HUGEINT AS c, (sum(cheque_value) * 1000000)::HUGEINT AS c_value,
           (sum(mobile_volume) * 1000000)::HUGEINT AS m, (sum(mobile_value) * 1000000)::HUGEINT AS m_value
    FROM payments
    GROUP BY ALL
), paired AS (
    SELECT *, lag(c) OVER (ORDER BY yr) AS c0, lag(m) OVER (ORDER BY yr) AS m0 FROM years
)
SELECT yr, months_in_year,
       cheque_vol, ((20000 * (c - c0) + sign(c - c0) * abs(c0)) // nullif(2 * c0, 0))::DOUBLE / 100 AS cheque_yoy_pct,
       mobile_vol, ((20000 * (m - m0) + sign(m - m0) * abs(m0)) // nullif(2 * m0, 0))::DOUBLE / 100 AS mobile_yoy_pct,
       ((2000000 * c_value + sign(c_value) * abs(c)) // nullif(2 * c, 0))::DOUBLE AS cheque_avg_baht,
       ((2000000 * m_value + sign(m_value) * abs(m)) // nullif(2 * m, 0))::DOUBLE AS mobile_avg_baht
FROM paired
