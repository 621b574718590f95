WITH months AS (
    SELECT entity_id, metric, year(period) * 12 + month(period) AS m, month(period)::INT AS month_no,
           sum(value) AS total
    FROM observations_long
    GROUP BY ALL
), trends AS (
    SELECT *, count(*) OVER thirteen AS n, sum(total) OVER thirteen + sum(total) OVER eleven AS weighted
    FROM months
    WINDOW thirteen AS (PARTITION BY entity_id, metric ORDER BY m RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING),
           eleven AS (PARTITION BY entity_id, metric ORDER BY m RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
), medians AS (
    SELECT entity_id, metric, month_no, count(*) AS n_ratios, median(24 * total::DOUBLE / weighted::DOUBLE) AS ratio
    FROM trends
    WHERE n = 13 AND weighted > 0
    GROUP BY ALL
)
SELECT entity_id, metric, month_no, n_ratios, ratio / avg(ratio) OVER series AS factor
FROM medians
WINDOW series AS (PARTITION BY entity_id, metric)
QUALIFY count(*) OVER series = 12 AND avg(ratio) OVER series > 0
