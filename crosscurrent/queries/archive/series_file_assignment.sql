WITH owners AS (
    SELECT file_name, entity_id, metric, arg_max(prefix, length(prefix)) AS prefix
    FROM raw_files
    JOIN metric_registry
      ON starts_with(file_name, prefix) AND regexp_full_match(substr(file_name, length(prefix) + 1), '(?s).*_.*\.json')
    GROUP BY ALL
)
SELECT file_name, entity_id, metric, prefix,
       CASE WHEN prefix IS NOT NULL
            THEN row_number() OVER (PARTITION BY entity_id, metric ORDER BY file_name) END AS read_order,
       count(prefix) OVER (PARTITION BY file_name) AS n_series
FROM raw_files LEFT JOIN owners USING (file_name)
