SELECT entity_id, min(period) AS first_month, max(period) AS last_month, count(*) AS n_months,
       date_diff('month', max(period), max(max(period)) OVER ())::INT AS months_behind
FROM payments
GROUP BY entity_id
