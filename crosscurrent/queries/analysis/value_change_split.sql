WITH figures AS (
    SELECT entity_id, 'cheque' AS channel, period, cheque_volume AS volume, cheque_value AS value FROM payments
    UNION ALL
    SELECT entity_id, 'mobile', period, mobile_volume, mobile_value FROM payments
), years AS (
    SELECT entity_id, channel, year(period) AS yr, sum(volume) AS n, sum(value) AS amount,
           (sum(value) * 1000000)::HUGEINT / (sum(volume) * 1000000)::HUGEINT AS size
    FROM figures
    GROUP BY ALL
    HAVING count(*) = 12 AND n > 0 AND amount IS NOT NULL
)
SELECT entity_id, channel, this.yr, this.amount - earlier.amount AS value_change,
       (this.n - earlier.n)::DOUBLE * (this.size + earlier.size) / 2 AS volume_effect,
       (this.n + earlier.n)::DOUBLE * (this.size - earlier.size) / 2 AS ticket_effect
FROM years this JOIN years earlier USING (entity_id, channel)
WHERE earlier.yr = this.yr - 1
