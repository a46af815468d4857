-- uses: layers
WITH clock AS (SELECT (max(ingest_date) + 1)::TIMESTAMP AS now FROM raw_shipments),
past AS (FROM scans WHERE event_ts < (FROM clock)),
last_scans AS (
    SELECT DISTINCT ON (shipment_id) * FROM past
    ORDER BY event_ts DESC, step DESC, event_id DESC, location_city DESC
)
SELECT shipment_id, carrier, status,
    coalesce(event_ts, actual_departure_ts, planned_departure_ts) AS last_activity_ts,
    (epoch((FROM clock)) - epoch(last_activity_ts)) / 3600 AS idle_hours, location_city AS last_city
FROM current_facts LEFT JOIN last_scans USING (shipment_id)
WHERE status IN ('created', 'in_transit', 'delayed')
    AND epoch((FROM clock)) - epoch(last_activity_ts) > 48 * 3600
    AND shipment_id NOT IN (
        SELECT shipment_id FROM past WHERE event_type IN ('delivered', 'returned'))
