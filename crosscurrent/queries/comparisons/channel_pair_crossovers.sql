WITH amounts AS (
    SELECT entity_id, period, channel, sum(value * unit_factor) AS amount
    FROM observations_long JOIN metric_units USING (metric)
    WHERE measure_kind = 'value'
    GROUP BY ALL
)
SELECT entity_id, a.channel AS challenger, b.channel AS incumbent, count(*) AS n_common,
       count(*) FILTER (a.amount > b.amount) AS n_ahead, min(period) FILTER (a.amount > b.amount) AS first_ahead,
       arg_max(a.amount > b.amount, period) AS ahead_now
FROM amounts a JOIN amounts b USING (entity_id, period)
WHERE a.channel <> b.channel
GROUP BY ALL
