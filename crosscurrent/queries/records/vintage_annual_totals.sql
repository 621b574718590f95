WITH quarter_ends AS (
    SELECT DISTINCT last_day(date_trunc('quarter', fetched_at) + INTERVAL 2 MONTH) AS as_of FROM raw_records
), known AS (
    SELECT as_of, entity_id, metric, period, value
    FROM valid_records JOIN quarter_ends ON fetched_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, entity_id, metric, period ORDER BY fetched_at DESC, source, pos) = 1
)
SELECT as_of, entity_id, metric, year(period) AS yr, count(*) AS n_periods, sum(value) AS total
FROM known
GROUP BY ALL
