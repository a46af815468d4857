-- uses: layers
WITH routes AS (
    FROM judged_routes c WHERE copy_no = 1 AND own_reasons = '' AND origin_warehouse_id IN (
        SELECT warehouse_id FROM processed_warehouses WHERE ingest_date <= c.ingest_date)
),
orders AS (
    FROM judged_orders c WHERE copy_no = 1 AND own_reasons = '' AND origin_warehouse_id IN (
        SELECT warehouse_id FROM processed_warehouses WHERE ingest_date <= c.ingest_date)
),
shipments AS (
    FROM judged_shipments c WHERE copy_no = 1 AND own_reasons = ''
        AND order_id IN (SELECT order_id FROM orders WHERE ingest_date <= c.ingest_date)
        AND route_id IN (SELECT route_id FROM routes WHERE ingest_date <= c.ingest_date)
),
events AS (
    FROM judged_delivery_events c WHERE copy_no = 1 AND own_reasons = ''
        AND shipment_id IN (SELECT shipment_id FROM shipments WHERE ingest_date <= c.ingest_date)
),
accepted (entity, ingest_date, reasons) AS (
    SELECT 'warehouses', ingest_date, '' FROM processed_warehouses UNION ALL
    SELECT 'routes', ingest_date, reasons FROM routes UNION ALL
    SELECT 'orders', ingest_date, reasons FROM orders UNION ALL
    SELECT 'shipments', ingest_date, reasons FROM shipments UNION ALL
    SELECT 'delivery_events', ingest_date, reasons FROM events
)
SELECT entity, ingest_date, count(reasons) AS accepted_rows,
    any_value(raw_rows - duplicates_removed) - count(reasons) AS rejected_rows,
    count(*) FILTER (reasons <> '') AS rescued_rows
FROM row_counts LEFT JOIN accepted USING (entity, ingest_date) GROUP BY 1, 2
