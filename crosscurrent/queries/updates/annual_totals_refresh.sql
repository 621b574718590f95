SELECT entity_id, metric, year(period) AS yr, count(*) AS n_periods,
       sum(coalesce(fetched.value, held.value)) AS total, sum(held.value) AS previous_total,
       count(*) <> count(held.value) OR sum(coalesce(fetched.value, held.value)) <> sum(held.value) AS changed
FROM observations_long held FULL JOIN latest_figures fetched USING (entity_id, metric, period)
GROUP BY ALL
