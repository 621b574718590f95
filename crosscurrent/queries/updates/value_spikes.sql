WITH surrounded AS (
    SELECT *, list_sort(list(value) OVER (PARTITION BY entity_id, metric ORDER BY period
                                          ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)) AS around
    FROM observations_long
), medians AS (
    SELECT *, around[(len(around) + 1) // 2] + around[len(around) // 2 + 1] AS twice
    FROM surrounded
    WHERE len(around) >= 3
)
SELECT entity_id, metric, period, value, twice::DOUBLE / 2 AS neighbour_median,
       CASE WHEN 2 * value >= 5 * twice THEN 'high' ELSE 'low' END AS direction
FROM medians
WHERE twice > 0 AND (2 * value >= 5 * twice OR 10 * value <= twice)
