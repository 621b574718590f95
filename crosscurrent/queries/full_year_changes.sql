-- The change in cheque volume between consecutive full years, with the entity's attributes.
WITH full_years AS (
    SELECT entity_id, year(period) AS yr, sum(cheque_volume) AS total
    FROM payments
    WHERE cheque_volume IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT month(period)) = 12
)
SELECT this.entity_id, kind, province, this.yr, this.total AS cheque_vol, earlier.total AS previous_vol,
       100 * (((this.total - earlier.total) * 1000000)::HUGEINT / (earlier.total * 1000000)::HUGEINT) AS change_pct
FROM full_years this
JOIN full_years earlier ON earlier.entity_id = this.entity_id AND earlier.yr = this.yr - 1 AND earlier.total > 0
LEFT JOIN entities ON entities.entity_id = this.entity_id
