-- For each kept row and each of its entity's conventions, whether the row keeps it.
conventions (entity, ingest_date, record_key, reasons, field_name, kept) AS (
    SELECT 'warehouses', ingest_date, warehouse_id, reasons,
        unnest(['warehouse_id', 'country_code', 'opened_date']),
        unnest([regexp_full_match(warehouse_id, 'WH-\d{3}'), country_code IN ('ES', 'PT', 'FR'),
            t_opened_date <= ingest_date])
    FROM judged_warehouses WHERE copy_no = 1
    UNION ALL
    SELECT 'routes', ingest_date, route_id, reasons, unnest(['route_id', 'distance_km']),
        unnest([regexp_full_match(route_id, 'RT-\d{4}'), t_distance_km < 5000])
    FROM judged_routes WHERE copy_no = 1
    UNION ALL
    SELECT 'orders', ingest_date, order_id, reasons,
        unnest(['order_id', 'customer_id', 'destination_postal_code', 'order_ts',
            'declared_value_eur']),
        unnest([regexp_full_match(order_id, 'ORD-\d{8}-\d{5}'),
            regexp_full_match(customer_id, 'CUST-\d{5}'),
            regexp_full_match(destination_postal_code, '\d{5}'), t_order_ts::DATE <= ingest_date,
            coalesce(t_declared_value_eur >= 0, true)])
    FROM judged_orders WHERE copy_no = 1
    UNION ALL
    SELECT 'shipments', ingest_date, shipment_id, reasons, 'shipment_id',
        regexp_full_match(shipment_id, 'SHP-\d{8}-\d{5}')
    FROM judged_shipments WHERE copy_no = 1
    UNION ALL
    SELECT 'delivery_events', ingest_date, event_id, reasons, 'event_id',
        regexp_full_match(
            lower(event_id), '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
    FROM judged_delivery_events WHERE copy_no = 1
)
