WITH days AS (
    SELECT *
    FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY entity_id, metric, period, fetched_at ORDER BY source, pos) = 1
), refetches AS (
    SELECT *, lag(value) OVER (PARTITION BY entity_id, metric, period ORDER BY fetched_at) AS earlier
    FROM days
    QUALIFY earlier IS NOT NULL
)
SELECT metric, floor(date_diff('month', period, fetched_at) / 12)::BIGINT AS age_years, count(*) AS n_refetches,
       count(*) FILTER (value > earlier) AS n_raised, count(*) FILTER (value < earlier) AS n_lowered,
       100 * count(*) FILTER (value <> earlier) / count(*) AS revised_pct
FROM refetches
GROUP BY ALL
