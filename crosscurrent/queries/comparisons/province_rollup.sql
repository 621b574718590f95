WITH groups AS (
    SELECT ['province_kind', 'province', 'kind', 'national'][grouping(province, kind) + 1] AS grain,
           province, kind, year(period) AS yr, count(DISTINCT entity_id) AS n_entities,
           sum(COLUMNS('.*_(volume|value)')) AS "\0"
    FROM payments LEFT JOIN entities USING (entity_id)
    GROUP BY yr, CUBE (province, kind)
)
SELECT grain, province, kind, yr, n_entities, cheque_volume AS cheque_vol, mobile_volume AS mobile_vol,
       1000000 * ((cheque_value * 1000000)::HUGEINT / nullif(cheque_volume * 1000000, 0)::HUGEINT) + 0 AS cheque_avg,
       1000000 * ((mobile_value * 1000000)::HUGEINT / nullif(mobile_volume * 1000000, 0)::HUGEINT) + 0 AS mobile_avg
FROM groups
