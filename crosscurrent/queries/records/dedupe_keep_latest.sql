SELECT entity_id, metric, period, value, fetched_at FROM latest_figures
