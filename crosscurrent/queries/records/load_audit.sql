WITH records AS (
    SELECT entity_id, metric, source, pos, CASE WHEN value IS NOT NULL THEN period END AS good, count(*) AS copies
    FROM parsed_records
    GROUP BY ALL
)
SELECT entity_id, metric, count(DISTINCT source) AS n_files, count(*) AS n_records,
       count(*) - count(good) AS n_rejected, count(good) - count(DISTINCT good) AS n_duplicates,
       count(DISTINCT good) AS n_kept, sum(copies - 1)::BIGINT AS n_redelivered,
       min(good) AS first_period, max(good) AS last_period
FROM records
GROUP BY ALL
