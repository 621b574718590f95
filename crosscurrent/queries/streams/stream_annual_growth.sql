WITH years AS (
    SELECT entity_id, metric, year(period) AS yr, count(*) AS n_periods, sum(value) AS total
    FROM observations_long
    GROUP BY ALL
), millionths AS (
    SELECT *, (total * 1000000)::HUGEINT AS t, lag(t) OVER (PARTITION BY entity_id, metric ORDER BY yr) AS t0 FROM years
)
SELECT * EXCLUDE (t, t0), ((20000 * (t - t0) + sign(t - t0) * abs(t0)) // nullif(2 * t0, 0))::DOUBLE / 100 AS yoy_pct
FROM millionths
