-- uses: layers
SELECT shipment_id, count(*) AS scans,
    min(event_ts) FILTER (event_type = 'pickup') AS pickup_ts,
    min(event_ts) FILTER (event_type = 'depart_warehouse') AS depart_ts,
    min(event_ts) FILTER (event_type = 'arrival_hub') AS hub_ts,
    min(event_ts) FILTER (event_type = 'out_for_delivery') AS out_for_delivery_ts,
    min(event_ts) FILTER (event_type = 'delivered') AS delivered_ts,
    min(event_ts) FILTER (event_type = 'returned') AS returned_ts,
    count(*) FILTER (event_type = 'delivery_failed') AS failed_attempts,
    (epoch(delivered_ts) - epoch(pickup_ts)) / 3600 AS pickup_to_door_hours
FROM scans GROUP BY shipment_id
