WITH numbered AS (
    SELECT *, unnest(range(1, 2 + date_diff('month', start_period, end_period) // 120))::INT AS k
    FROM series_list
    WHERE series_code IS NOT NULL AND start_period <= end_period
)
SELECT dataset, k AS window_no, dataset || '_w' || lpad(k::VARCHAR, 4, '0') AS request_name, series_code,
       (start_period + to_months(120 * (k - 1)))::DATE AS window_start,
       least((start_period + to_months(120 * k))::DATE - 1, end_period) AS window_end
FROM numbered
WHERE window_start <= end_period
