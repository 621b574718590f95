WITH present AS (
    SELECT DISTINCT entity_id, metric, year(period) * 12 + month(period) - 1 AS m FROM observations_long
), expected AS (
    SELECT entity_id, metric, max(m) AS last_present,
           unnest(generate_series(min(m), (SELECT max(m) FROM present))) AS m
    FROM present
    GROUP BY entity_id, metric
), missing AS (
    SELECT *, m - row_number() OVER (PARTITION BY entity_id, metric ORDER BY m) AS gap
    FROM expected ANTI JOIN present USING (entity_id, metric, m)
), cut AS (
    SELECT *, (row_number() OVER (PARTITION BY entity_id, metric, gap ORDER BY m) - 1) // 120 AS piece FROM missing
)
SELECT entity_id, metric, make_date(min(m) // 12, min(m) % 12 + 1, 1) AS window_start,
       last_day(make_date(max(m) // 12, max(m) % 12 + 1, 1)) AS window_end,
       count(*)::INT AS n_months, max(m) > last_present AS at_end
FROM cut
GROUP BY entity_id, metric, last_present, gap, piece
