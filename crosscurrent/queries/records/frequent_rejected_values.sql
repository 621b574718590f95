SELECT value_raw, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_invalid
FROM parsed_records
WHERE value_raw IS NOT NULL AND value IS NULL
GROUP BY value_raw
QUALIFY 100 * approx_count >= n_invalid
