SELECT fetched_at, metric, count(*) AS n_records,
       count(*) FILTER (period IS NULL) AS n_bad_period, count(*) FILTER (value IS NULL) AS n_bad_value,
       count(*) FILTER (period IS NULL OR value IS NULL) AS n_rejected,
       count(*) FILTER (loaded_at::DATE > fetched_at) AS n_late, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM parsed_records)
GROUP BY ALL
