-- uses: layers
WITH documents AS (
    SELECT 'warehouses' AS entity, warehouse_id AS record_key, ingest_date, to_json(p) AS document
    FROM processed_warehouses p
    UNION ALL SELECT 'routes', route_id, ingest_date, to_json(p) FROM processed_routes p
    UNION ALL SELECT 'orders', order_id, ingest_date, to_json(p) FROM processed_orders p
    UNION ALL SELECT 'shipments', shipment_id, ingest_date, to_json(p) FROM processed_shipments p
    UNION ALL SELECT 'delivery_events', event_id, ingest_date, to_json(p)
    FROM processed_delivery_events p
),
resent AS (
    SELECT entity, document,
        lag(document) OVER (PARTITION BY entity, record_key ORDER BY ingest_date) AS earlier
    FROM documents QUALIFY earlier IS NOT NULL
),
fields AS (
    SELECT entity, unnest(names) AS field_name
    FROM (VALUES
        ('warehouses', ['name', 'city', 'province', 'country_code', 'capacity_packages',
            'opened_date', 'is_active']),
        ('routes', ['origin_warehouse_id', 'destination_city', 'destination_province',
            'distance_km', 'expected_transit_hours', 'carrier']),
        ('orders', ['customer_id', 'order_ts', 'origin_warehouse_id', 'destination_city',
            'destination_postal_code', 'num_packages', 'total_weight_kg', 'declared_value_eur',
            'service_level']),
        ('shipments', ['order_id', 'route_id', 'planned_departure_ts', 'planned_delivery_ts',
            'actual_departure_ts', 'actual_delivery_ts', 'status', 'cost_eur']),
        ('delivery_events', ['shipment_id', 'event_ts', 'event_type', 'location_city', 'notes'])
    ) AS layouts(entity, names)
),
compared AS (
    SELECT entity, field_name, document,
        json_extract_string(earlier, field_name) AS old_value,
        json_extract_string(document, field_name) AS new_value
    FROM fields LEFT JOIN resent USING (entity)
)
SELECT entity, field_name, count(document) AS resends,
    count(new_value) FILTER (old_value IS NULL) AS filled,
    count(old_value) FILTER (new_value IS NULL) AS cleared,
    count(*) FILTER (old_value <> new_value) AS rewritten
FROM compared GROUP BY ALL
