WITH years AS (
    SELECT entity_id, year(period) AS yr, count(*) AS n_rows,
           (sum(COLUMNS('.*_(volume|value)')) * 1000000)::HUGEINT AS "\0"
    FROM payments
    GROUP BY ALL
), usable AS (
    SELECT entity_id, yr, cheque_value / cheque_volume AS cheque, mobile_value / mobile_volume AS mobile
    FROM years
    WHERE n_rows = 12 AND COLUMNS('.*_(volume|value)') > 0
), steps AS (
    SELECT *, cheque > lag(cheque) OVER earlier AS rose, mobile < lag(mobile) OVER earlier AS fell
    FROM usable
    WINDOW earlier AS (PARTITION BY entity_id ORDER BY yr)
)
SELECT entity_id, count(*) AS n_years,
       arg_min(cheque / mobile, yr) AS first_ratio, arg_max(cheque / mobile, yr) AS last_ratio,
       count(*) FILTER (rose) AS n_cheque_rises, count(*) FILTER (fell) AS n_mobile_falls,
       count(*) FILTER (rose AND fell) = count(*) - 1 AS always_diverging
FROM steps
GROUP BY entity_id
HAVING count(*) >= 2
