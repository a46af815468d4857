-- uses: layers
FROM processed_delivery_events
