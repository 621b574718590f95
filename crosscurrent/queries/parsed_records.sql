-- Every row of raw_records, repeats included, with its period and value parsed or null.
WITH trimmed AS (
    SELECT *,
           regexp_replace(period_raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS p,
           regexp_replace(replace(value_raw, ',', ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS v
    FROM raw_records
)
SELECT * EXCLUDE (p, v),
       CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?') AND p NOT LIKE '0000%'
            THEN try_cast(left(p || '-01', 10) AS DATE) END AS period,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(v AS DECIMAL(28, 6)) END AS value
FROM trimmed
