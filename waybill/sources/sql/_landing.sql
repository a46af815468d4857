-- The records of the archived landing files. ``texts`` holds one value per field.
layouts (entity, field_names) AS (VALUES
    ('warehouses',
        ['warehouse_id', 'name', 'city', 'province', 'country_code', 'capacity_packages',
         'opened_date', 'is_active']),
    ('routes',
        ['route_id', 'origin_warehouse_id', 'destination_city', 'destination_province',
         'distance_km', 'expected_transit_hours', 'carrier']),
    ('orders',
        ['order_id', 'customer_id', 'order_ts', 'origin_warehouse_id', 'destination_city',
         'destination_postal_code', 'num_packages', 'total_weight_kg', 'declared_value_eur',
         'service_level']),
    ('shipments',
        ['shipment_id', 'order_id', 'route_id', 'planned_departure_ts', 'planned_delivery_ts',
         'actual_departure_ts', 'actual_delivery_ts', 'status', 'cost_eur']),
    ('delivery_events',
        ['event_id', 'shipment_id', 'event_ts', 'event_type', 'location_city', 'notes'])
),
landing_lines AS (
    SELECT *, trim(line_text, ' ') = '' AS is_blank,
        entity <> 'delivery_events' AND line_no = min(line_no) FILTER (trim(line_text, ' ') <> '')
            OVER (PARTITION BY entity, ingest_date, file_name) AS is_header,
        CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' ELSE false END
            AS is_object
    FROM (FROM landing_master_lines UNION ALL BY NAME FROM landing_feed_lines)
    JOIN layouts USING (entity)
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(
            ',' || CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '')
                        ELSE line_text END,
            ',("(?:[^"]|"")*[^,]*|[^,]*)', 1),
        lambda v: CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END
    ) AS csv_values
    FROM landing_lines
),
landing_records AS (
    SELECT entity, ingest_date, file_name,
        entity || '/ingest_date=' || ingest_date || '/' || file_name AS source_file,
        list_transform(field_names, lambda name, i: CASE
            WHEN entity <> 'delivery_events' THEN nullif(csv_values[i], '')
            WHEN is_object THEN json_extract_string(line_text, '$.' || name) END) AS texts
    FROM split_lines WHERE NOT is_blank AND NOT is_header
),
complete_dates AS (
    SELECT ingest_date FROM landing_lines GROUP BY ALL HAVING count(DISTINCT entity) = 5
)
