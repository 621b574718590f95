SELECT kind, CASE WHEN yr <= 2019 THEN 'before' WHEN yr <= 2021 THEN 'shock' ELSE 'after' END AS era,
       count(DISTINCT entity_id) AS n_entities, count(*) AS n_years, count(*) FILTER (change_pct < 0) AS n_falling,
       quantile_cont(change_pct, 0.25) AS p25_pct, quantile_cont(change_pct, 0.5) AS median_pct,
       quantile_cont(change_pct, 0.75) AS p75_pct
FROM full_year_changes
GROUP BY ALL
