-- uses: layers
WITH pointing(entity, field_name, parent, parent_key, ingest_date, reasons) AS (
    SELECT 'routes', 'origin_warehouse_id', 'warehouses', origin_warehouse_id, ingest_date, reasons
    FROM judged_routes WHERE copy_no = 1
    UNION ALL
    SELECT 'orders', 'origin_warehouse_id', 'warehouses', origin_warehouse_id, ingest_date, reasons
    FROM judged_orders WHERE copy_no = 1
    UNION ALL
    SELECT 'shipments', 'order_id', 'orders', order_id, ingest_date, reasons
    FROM judged_shipments WHERE copy_no = 1
    UNION ALL
    SELECT 'shipments', 'route_id', 'routes', route_id, ingest_date, reasons
    FROM judged_shipments WHERE copy_no = 1
    UNION ALL
    SELECT 'delivery_events', 'shipment_id', 'shipments', shipment_id, ingest_date, reasons
    FROM judged_delivery_events WHERE copy_no = 1
),
known(parent, parent_key, accepted_on) AS (
    SELECT 'warehouses', warehouse_id, min(ingest_date) FROM processed_warehouses GROUP BY 2
    UNION ALL SELECT 'routes', route_id, min(ingest_date) FROM processed_routes GROUP BY 2
    UNION ALL SELECT 'orders', order_id, min(ingest_date) FROM processed_orders GROUP BY 2
    UNION ALL SELECT 'shipments', shipment_id, min(ingest_date) FROM processed_shipments GROUP BY 2
)
SELECT entity, field_name, (accepted_on - ingest_date)::INT AS gap_days, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY entity, field_name) AS share
FROM pointing LEFT JOIN known USING (parent, parent_key)
WHERE contains(reasons, 'E03:' || field_name || ':')
GROUP BY 1, 2, 3
