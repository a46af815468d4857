-- uses: layers
FROM (
    SELECT shipment_id, event_ts AS silent_since, event_type, location_city,
        lead(event_ts) OVER (
            PARTITION BY shipment_id ORDER BY event_ts, step, event_id, location_city
        ) AS resumed_ts
    FROM timely_scans
)
WHERE event_type NOT IN ('delivered', 'returned')
    AND coalesce(resumed_ts, (SELECT max(ingest_date) + 1 FROM raw_delivery_events))
        > silent_since + INTERVAL 24 HOUR
