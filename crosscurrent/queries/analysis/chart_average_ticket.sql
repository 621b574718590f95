WITH years AS (
    SELECT entity_id, year(period) AS yr, count(*) AS n_rows,
           (sum(COLUMNS('.*_(volume|value)')) * 1000000)::HUGEINT AS "\0"
    FROM payments
    GROUP BY ALL
)
SELECT entity_id, yr,
       1000000 * (cheque_value / nullif(cheque_volume, 0)) + 0 AS cheque_avg,
       1000000 * (mobile_value / nullif(mobile_volume, 0)) + 0 AS mobile_avg
FROM years
WHERE n_rows = 12
