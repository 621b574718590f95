WITH days AS (
    SELECT *
    FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY entity_id, metric, period, fetched_at ORDER BY source, pos) = 1
), changes AS (
    SELECT *,
           value IS DISTINCT FROM lag(value) OVER (PARTITION BY entity_id, metric, period ORDER BY fetched_at) AS is_new
    FROM days
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY entity_id, metric, period ORDER BY fetched_at))::INT AS version_no
    FROM changes
), versions AS (
    SELECT entity_id, metric, period, version_no, value, min(fetched_at) AS valid_from, count(*) AS n_fetch_days
    FROM numbered
    GROUP BY ALL
)
SELECT entity_id, metric, period, version_no, value, valid_from,
       lead(valid_from) OVER (PARTITION BY entity_id, metric, period ORDER BY version_no) AS valid_to, n_fetch_days
FROM versions
