WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY period) AS row_no,
           count(*) OVER (PARTITION BY entity_id) AS n_rows
    FROM volume_indexes
)
SELECT entity_id, period, row_no, n_rows,
       CASE WHEN n_rows <= 30 THEN 'all' WHEN row_no <= 5 THEN 'head' ELSE 'tail' END AS section,
       cheque_idx, mobile_idx
FROM numbered
WHERE n_rows <= 30 OR row_no <= 5 OR row_no > n_rows - 5
