-- uses: layers
WITH usable_routes AS (
    SELECT r.route_id, r.ingest_date, r.carrier, r.expected_transit_hours, w.city AS origin_city
    FROM judged_routes r JOIN processed_warehouses w ON warehouse_id = origin_warehouse_id
    WHERE copy_no = 1 AND own_reasons = ''
    QUALIFY row_number() OVER (PARTITION BY r.route_id, r.ingest_date
        ORDER BY w.ingest_date > r.ingest_date, abs(w.ingest_date - r.ingest_date)) = 1
),
usable_orders AS (
    FROM judged_orders SEMI JOIN processed_warehouses ON warehouse_id = origin_warehouse_id
    WHERE copy_no = 1 AND own_reasons = ''
)
SELECT shipment_id, s.ingest_date, o.ingest_date AS order_ingest_date,
    r.ingest_date AS route_ingest_date, customer_id, service_level,
    total_weight_kg::DOUBLE AS total_weight_kg, carrier,
    expected_transit_hours::INTEGER AS expected_transit_hours, origin_city
FROM judged_shipments s JOIN usable_orders o USING (order_id) JOIN usable_routes r USING (route_id)
WHERE s.copy_no = 1 AND s.own_reasons = ''
QUALIFY row_number() OVER (PARTITION BY shipment_id, s.ingest_date ORDER BY
    o.ingest_date > s.ingest_date, abs(o.ingest_date - s.ingest_date),
    r.ingest_date > s.ingest_date, abs(r.ingest_date - s.ingest_date)) = 1
