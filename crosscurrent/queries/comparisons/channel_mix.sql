WITH totals AS (
    SELECT entity_id, year(period) AS yr, channel,
           sum(value * unit_factor) FILTER (measure_kind = 'volume') AS n,
           sum(value * unit_factor) FILTER (measure_kind = 'value') AS amount
    FROM observations_long JOIN metric_units USING (metric)
    GROUP BY ALL
)
SELECT entity_id, yr, channel, n::DOUBLE AS transactions, amount::DOUBLE AS baht,
       amount::DOUBLE / nullif(n, 0)::DOUBLE + 0 AS avg_baht,
       100 * (n::DOUBLE / nullif(sum(n) OVER all_channels, 0)::DOUBLE) + 0 AS volume_share_pct,
       100 * (amount::DOUBLE / nullif(sum(amount) OVER all_channels, 0)::DOUBLE) + 0 AS value_share_pct
FROM totals
WINDOW all_channels AS (PARTITION BY entity_id, yr)
