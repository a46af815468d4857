-- uses: landing
SELECT texts[1] AS event_id, texts[2] AS shipment_id, texts[3] AS event_ts, texts[4] AS event_type,
    texts[5] AS location_city, texts[6] AS notes, ingest_date, source_file
FROM landing_records WHERE entity = 'delivery_events'
