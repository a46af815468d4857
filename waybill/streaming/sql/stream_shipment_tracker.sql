-- uses: layers
SELECT shipment_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    last(event_type ORDER BY event_ts, step) AS last_event_type,
    last(location_city ORDER BY event_ts, step, event_id, location_city) AS last_city,
    count(*) AS scans, count(*) FILTER (event_type = 'delivery_failed') AS failed_attempts,
    bool_or(event_type IN ('delivered', 'returned')) AS is_closed
FROM timely_scans GROUP BY shipment_id
