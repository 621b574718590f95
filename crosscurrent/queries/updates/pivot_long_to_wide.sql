SELECT entity_id, period,
       max(value) FILTER (metric = 'cheque_volume') AS cheque_volume,
       max(value) FILTER (metric = 'cheque_value') AS cheque_value,
       max(value) FILTER (metric = 'mobile_volume') AS mobile_volume,
       max(value) FILTER (metric = 'mobile_value') AS mobile_value,
       max(value) FILTER (metric = 'card_volume') AS card_volume,
       max(value) FILTER (metric = 'card_value') AS card_value,
       max(value) FILTER (metric = 'ewallet_volume') AS ewallet_volume,
       max(value) FILTER (metric = 'ewallet_value') AS ewallet_value,
       max(value) FILTER (metric = 'wire_volume') AS wire_volume,
       max(value) FILTER (metric = 'wire_value') AS wire_value
FROM observations_long
WHERE regexp_full_match(metric, '(cheque|mobile|card|ewallet|wire)_(volume|value)')
GROUP BY ALL
