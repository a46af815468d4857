-- The raw tables as a load of the complete landing dates makes them.
raw_warehouses AS (
    SELECT
        texts[1] AS warehouse_id, texts[2] AS name, texts[3] AS city, texts[4] AS province,
        texts[5] AS country_code, texts[6] AS capacity_packages, texts[7] AS opened_date,
        texts[8] AS is_active, ingest_date, source_file AS _source_file, '' AS _load_ts,
        '' AS _batch_id
    FROM landing_records JOIN complete_dates USING (ingest_date) WHERE entity = 'warehouses'
),
raw_routes AS (
    SELECT
        texts[1] AS route_id, texts[2] AS origin_warehouse_id, texts[3] AS destination_city,
        texts[4] AS destination_province, texts[5] AS distance_km,
        texts[6] AS expected_transit_hours, texts[7] AS carrier, ingest_date,
        source_file AS _source_file, '' AS _load_ts, '' AS _batch_id
    FROM landing_records JOIN complete_dates USING (ingest_date) WHERE entity = 'routes'
),
raw_orders AS (
    SELECT
        texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_ts,
        texts[4] AS origin_warehouse_id, texts[5] AS destination_city,
        texts[6] AS destination_postal_code, texts[7] AS num_packages,
        texts[8] AS total_weight_kg, texts[9] AS declared_value_eur, texts[10] AS service_level,
        ingest_date, source_file AS _source_file, '' AS _load_ts, '' AS _batch_id
    FROM landing_records JOIN complete_dates USING (ingest_date) WHERE entity = 'orders'
),
raw_shipments AS (
    SELECT
        texts[1] AS shipment_id, texts[2] AS order_id, texts[3] AS route_id,
        texts[4] AS planned_departure_ts, texts[5] AS planned_delivery_ts,
        texts[6] AS actual_departure_ts, texts[7] AS actual_delivery_ts, texts[8] AS status,
        texts[9] AS cost_eur, ingest_date, source_file AS _source_file, '' AS _load_ts,
        '' AS _batch_id
    FROM landing_records JOIN complete_dates USING (ingest_date) WHERE entity = 'shipments'
),
raw_delivery_events AS (
    SELECT
        texts[1] AS event_id, texts[2] AS shipment_id, texts[3] AS event_ts,
        texts[4] AS event_type, texts[5] AS location_city, texts[6] AS notes, ingest_date,
        source_file AS _source_file, '' AS _load_ts, '' AS _batch_id
    FROM landing_records JOIN complete_dates USING (ingest_date) WHERE entity = 'delivery_events'
)
