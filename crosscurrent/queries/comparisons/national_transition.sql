WITH months AS (
    SELECT date_trunc('month', period)::DATE AS period, count(DISTINCT entity_id) AS n_entities,
           sum(COLUMNS('.*_(volume|value)')) AS "\0"
    FROM payments
    GROUP BY ALL
), millionths AS (
    SELECT period, (cheque_volume * 1000000)::HUGEINT AS c, (mobile_volume * 1000000)::HUGEINT AS m,
           first(c) OVER (ORDER BY period) AS c0, first(m) OVER (ORDER BY period) AS m0
    FROM months
    WHERE c IS NOT NULL AND m IS NOT NULL
)
SELECT months.*,
       ((2000 * c + sign(c) * abs(c0)) // nullif(2 * c0, 0))::DOUBLE / 10 AS cheque_idx,
       ((2000 * m + sign(m) * abs(m0)) // nullif(2 * m0, 0))::DOUBLE / 10 AS mobile_idx,
       period IS NOT DISTINCT FROM (SELECT min(period) FROM months WHERE mobile_value > cheque_value) AS is_crossover
FROM months LEFT JOIN millionths USING (period)
