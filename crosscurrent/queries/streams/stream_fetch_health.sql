SELECT time_bucket(INTERVAL 10 MINUTE, replied_at) AS window_start, count(*) AS n_replies,
       count(*) FILTER (status IS NULL) AS n_timeouts, count(*) FILTER (status BETWEEN 400 AND 599) AS n_errors,
       count(*) FILTER (attempt > 1) AS n_retries, avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_replies)
GROUP BY ALL
