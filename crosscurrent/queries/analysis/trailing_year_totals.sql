WITH months AS (
    SELECT entity_id, metric, date_trunc('month', period)::DATE AS period, sum(value) AS month_total
    FROM observations_long
    GROUP BY ALL
), framed AS (
    SELECT *, count(*) OVER past_year AS n_months,
           CASE WHEN count(*) OVER past_year = 12 THEN sum(month_total) OVER past_year END AS trailing_total
    FROM months
    WINDOW past_year AS (PARTITION BY entity_id, metric ORDER BY year(period) * 12 + month(period) RANGE 11 PRECEDING)
)
SELECT this.*,
       100 * ((this.trailing_total - earlier.trailing_total)::DOUBLE / nullif(earlier.trailing_total, 0)::DOUBLE) + 0
           AS growth_pct
FROM framed this
LEFT JOIN framed earlier ON earlier.entity_id = this.entity_id AND earlier.metric = this.metric
                        AND earlier.period = (this.period - INTERVAL 12 MONTH)::DATE
