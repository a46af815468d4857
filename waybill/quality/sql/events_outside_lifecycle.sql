-- uses: layers
SELECT event_id, ingest_date, shipment_id, event_type, event_ts,
    CASE WHEN actual_departure_ts IS NULL THEN 'not_departed'
         WHEN event_ts < actual_departure_ts THEN 'before_departure'
         WHEN event_ts > actual_delivery_ts THEN 'after_delivery' END AS violation,
    CASE violation WHEN 'before_departure' THEN epoch(actual_departure_ts) - epoch(event_ts)
         WHEN 'after_delivery' THEN epoch(event_ts) - epoch(actual_delivery_ts) END / 3600
        AS hours_outside
FROM processed_delivery_events JOIN processed_shipments USING (shipment_id, ingest_date)
WHERE violation IS NOT NULL
