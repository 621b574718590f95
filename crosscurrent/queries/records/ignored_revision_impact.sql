WITH years AS (
    SELECT entity_id, metric, year(period) AS yr, count(*) AS n_periods,
           count(*) FILTER (kept.value <> latest.value) AS n_revised,
           sum(kept.value) AS kept_total, sum(latest.value) AS latest_total
    FROM first_figures kept JOIN latest_figures latest USING (entity_id, metric, period)
    GROUP BY ALL
)
SELECT *, 100 * ((latest_total - kept_total)::DOUBLE / nullif(kept_total, 0)::DOUBLE) + 0 AS change_pct
FROM years
WHERE n_revised > 0
