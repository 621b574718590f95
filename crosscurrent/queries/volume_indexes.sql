-- Both volumes against the first period that has both. Rounding is done on whole numbers of millionths.
WITH millionths AS (
    SELECT entity_id, period,
           (cheque_volume::DECIMAL(38, 6) * 1000000)::HUGEINT AS c,
           (mobile_volume::DECIMAL(38, 6) * 1000000)::HUGEINT AS m
    FROM payments
    WHERE cheque_volume IS NOT NULL AND mobile_volume IS NOT NULL
), bases AS (
    SELECT entity_id, arg_min(c, period) AS c0, arg_min(m, period) AS m0 FROM millionths GROUP BY ALL
)
SELECT entity_id, period,
       ((2000 * c + sign(c) * abs(c0)) // nullif(2 * c0, 0))::DOUBLE / 10 AS cheque_idx,
       ((2000 * m + sign(m) * abs(m0)) // nullif(2 * m0, 0))::DOUBLE / 10 AS mobile_idx
FROM millionths JOIN bases USING (entity_id)
