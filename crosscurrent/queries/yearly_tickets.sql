-- Yearly tickets in whole baht. Rounding is done on whole numbers of millionths, so it is exact.
WITH millionths AS (
    SELECT entity_id, year(period) AS yr,
           (sum(cheque_value) * 1000000)::HUGEINT AS c, (sum(cheque_volume) * 1000000)::HUGEINT AS c_count,
           (sum(mobile_value) * 1000000)::HUGEINT AS m, (sum(mobile_volume) * 1000000)::HUGEINT AS m_count
    FROM payments
    GROUP BY ALL
)
SELECT entity_id, yr,
       ((2000000 * c + sign(c) * abs(c_count)) // nullif(2 * c_count, 0))::DOUBLE AS cheque_avg_baht,
       ((2000000 * m + sign(m) * abs(m_count)) // nullif(2 * m_count, 0))::DOUBLE AS mobile_avg_baht
FROM millionths
