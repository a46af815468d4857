-- uses: layers
WITH attempts AS (
    SELECT shipment_id, count(*) AS attempts, bool_or(event_type = 'delivered') AS delivered,
        first(event_type ORDER BY event_ts, step) = 'delivered' AS first_time
    FROM scans WHERE event_type IN ('delivered', 'delivery_failed') GROUP BY shipment_id
)
SELECT f.carrier, destination_province, count(*) AS attempted_shipments,
    count(*) FILTER (first_time) AS first_time_successes,
    avg(first_time::INTEGER) AS first_time_rate, count(*) FILTER (NOT delivered) AS never_delivered,
    avg(attempts) AS avg_attempts
FROM current_facts f
JOIN attempts USING (shipment_id)
JOIN processed_routes USING (route_id, ingest_date)
GROUP BY 1, 2
