WITH crossings AS (
    SELECT entity_id, date_trunc('month', min(period) FILTER (mobile_value > cheque_value))::DATE AS crossed_in
    FROM payments
    GROUP BY entity_id
), entity_months AS (
    SELECT province, crossed_in,
           unnest((SELECT generate_series(date_trunc('month', min(period)), max(period)::TIMESTAMP, INTERVAL 1 MONTH)
                   FROM payments))::DATE AS period
    FROM crossings LEFT JOIN entities USING (entity_id)
)
SELECT province, period, count(*) AS n_entities, count(*) FILTER (crossed_in = period) AS n_new,
       count(*) FILTER (crossed_in <= period) AS n_crossed,
       100 * count(*) FILTER (crossed_in <= period) / count(*) AS crossed_pct
FROM entity_months
GROUP BY ALL
