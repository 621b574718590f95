WITH full_years AS (
    SELECT entity_id, metric, year(period) AS yr, sum(value) AS total
    FROM observations_long
    GROUP BY ALL
    HAVING count(DISTINCT month(period)) = 12
), ends AS (
    SELECT entity_id, metric, min(yr) AS first_yr, max(yr) AS last_yr,
           arg_min(total, yr) AS first_total, arg_max(total, yr) AS last_total,
           first(yr ORDER BY total DESC, yr) AS peak_yr
    FROM full_years
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT * EXCLUDE (peak_yr),
       CASE WHEN first_total > 0
            THEN 100 * ((last_total - first_total)::DOUBLE / first_total::DOUBLE) END AS change_pct,
       CASE WHEN first_total > 0 AND last_total >= 0
            THEN 100 * (pow(last_total::DOUBLE / first_total::DOUBLE, 1 / (last_yr - first_yr)) - 1) END AS annual_pct,
       peak_yr
FROM ends
