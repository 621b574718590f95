-- Yearly volumes and their growth. Rounding is done on whole numbers of millionths, so it is exact.
WITH years AS (
    SELECT entity_id, year(period) AS yr, count(*) AS months_in_year,
           sum(cheque_volume) AS cheque_vol, sum(mobile_volume) AS mobile_vol
    FROM payments
    GROUP BY ALL
), millionths AS (
    SELECT *,
           (cheque_vol * 1000000)::HUGEINT AS c, (lag(cheque_vol) OVER earlier * 1000000)::HUGEINT AS c0,
           (mobile_vol * 1000000)::HUGEINT AS m, (lag(mobile_vol) OVER earlier * 1000000)::HUGEINT AS m0
    FROM years
    WINDOW earlier AS (PARTITION BY entity_id ORDER BY yr)
)
SELECT entity_id, yr, months_in_year,
       cheque_vol, ((20000 * (c - c0) + sign(c - c0) * abs(c0)) // nullif(2 * c0, 0))::DOUBLE / 100 AS cheque_yoy_pct,
       mobile_vol, ((20000 * (m - m0) + sign(m - m0) * abs(m0)) // nullif(2 * m0, 0))::DOUBLE / 100 AS mobile_yoy_pct
FROM millionths
