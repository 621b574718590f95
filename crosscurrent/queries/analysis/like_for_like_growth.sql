WITH months AS (
    SELECT entity_id, channel, year(period) AS yr, month(period) AS month_no, sum(volume) AS volume
    FROM payments UNPIVOT (volume FOR channel IN (cheque_volume AS cheque, mobile_volume AS mobile))
    GROUP BY ALL
), years AS (
    SELECT this.entity_id, this.channel, this.yr, count(*) AS n_months,
           sum(this.volume) AS volume, sum(earlier.volume) AS previous_volume
    FROM months this
    JOIN months earlier ON earlier.entity_id = this.entity_id AND earlier.channel = this.channel
                       AND earlier.month_no = this.month_no AND earlier.yr = this.yr - 1
    GROUP BY ALL
)
SELECT *, 100 * ((volume - previous_volume)::DOUBLE / nullif(previous_volume, 0)::DOUBLE) + 0 AS growth_pct
FROM years
