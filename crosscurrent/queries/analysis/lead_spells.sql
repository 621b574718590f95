WITH led AS (
    SELECT entity_id, period, abs(mobile_value - cheque_value) AS gap,
           CASE sign(mobile_value - cheque_value) WHEN 1 THEN 'mobile' WHEN -1 THEN 'cheque' ELSE 'tie' END AS leader
    FROM payments
    WHERE gap IS NOT NULL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY period)
              - row_number() OVER (PARTITION BY entity_id, leader ORDER BY period) AS run
    FROM led
)
SELECT entity_id, (row_number() OVER (PARTITION BY entity_id ORDER BY min(period)))::INT AS spell_no, leader,
       min(period) AS first_period, max(period) AS last_period, count(*) AS n_periods,
       max(gap)::DECIMAL(38, 6) AS widest_gap,
       leader = 'mobile' AND max(period) = max(max(period)) OVER (PARTITION BY entity_id) AS is_lasting
FROM runs
GROUP BY entity_id, leader, run
