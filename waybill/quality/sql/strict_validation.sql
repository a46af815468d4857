-- uses: layers, conventions, silent_nulls
WITH RECURSIVE at_fault AS (
    SELECT entity, ingest_date, record_key FROM conventions WHERE reasons = '' AND NOT kept
    UNION
    SELECT entity, ingest_date, record_key FROM silent_nulls
),
children (entity, ingest_date, record_key, parent, parent_key) AS (
    SELECT 'routes', ingest_date, route_id, 'warehouses', origin_warehouse_id FROM processed_routes
    UNION ALL
    SELECT 'orders', ingest_date, order_id, 'warehouses', origin_warehouse_id FROM processed_orders
    UNION ALL
    SELECT 'shipments', ingest_date, shipment_id, unnest(['orders', 'routes']),
        unnest([order_id, route_id])
    FROM processed_shipments
    UNION ALL
    SELECT 'delivery_events', ingest_date, event_id, 'shipments', shipment_id
    FROM processed_delivery_events
),
lost AS (
    FROM at_fault
    UNION
    SELECT c.entity, c.ingest_date, c.record_key FROM children c JOIN lost l
        ON l.entity = parent AND l.record_key = parent_key AND l.ingest_date = c.ingest_date
)
SELECT entity, ingest_date, valid_rows, valid_rows - all_lost AS strict_valid_rows, lost_directly,
    all_lost - lost_directly AS lost_by_cascade
FROM (
    SELECT *,
        (SELECT count(*) FROM lost WHERE entity = r.entity AND ingest_date = r.ingest_date)
            AS all_lost,
        (SELECT count(*) FROM at_fault WHERE entity = r.entity AND ingest_date = r.ingest_date)
            AS lost_directly
    FROM row_counts r
)
