SELECT entity_id, period,
       max(value) FILTER (metric = 'cheque_volume') AS cheque_volume,
       max(value) FILTER (metric = 'cheque_value') AS cheque_value,
       max(value) FILTER (metric = 'mobile_volume') AS mobile_volume,
       max(value) FILTER (metric = 'mobile_value') AS mobile_value,
       max(fetched_at) AS last_fetched_at
FROM latest_figures
WHERE metric IN ('cheque_volume', 'cheque_value', 'mobile_volume', 'mobile_value')
GROUP BY ALL
