WITH figures AS (
    SELECT entity_id, 'cheque' AS channel, period, cheque_volume AS volume, cheque_value AS value FROM payments
    UNION ALL
    SELECT entity_id, 'mobile', period, mobile_volume, mobile_value FROM payments
), years AS (
    SELECT entity_id, channel, year(period) AS yr, count(*) FILTER ((volume IS NULL) <> (value IS NULL)) AS n_unmatched,
           (sum(value) * 1000000)::HUGEINT AS all_value, (sum(volume) * 1000000)::HUGEINT AS all_volume,
           (sum(value) FILTER (volume IS NOT NULL) * 1000000)::HUGEINT AS matched_value,
           (sum(volume) FILTER (value IS NOT NULL) * 1000000)::HUGEINT AS matched_volume
    FROM figures
    GROUP BY ALL
)
SELECT entity_id, channel, yr, n_unmatched, 1000000 * (all_value / nullif(all_volume, 0)) + 0 AS ticket,
       1000000 * (matched_value / nullif(matched_volume, 0)) + 0 AS matched_ticket,
       100 * (ticket / nullif(matched_ticket, 0) - 1) AS bias_pct
FROM years
WHERE n_unmatched > 0
