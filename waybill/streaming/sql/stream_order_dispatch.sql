-- uses: layers
WITH bookings AS (
    SELECT DISTINCT order_id, t_order_ts AS order_ts FROM typed_orders
    WHERE order_id <> '' AND ingest_date - t_order_ts::DATE BETWEEN 0 AND 14
),
departures AS (
    SELECT DISTINCT shipment_id, order_id, t_actual_departure_ts AS actual_departure_ts
    FROM typed_shipments
    WHERE shipment_id <> '' AND ingest_date - t_actual_departure_ts::DATE BETWEEN 0 AND 14
)
SELECT b.order_id, order_ts, shipment_id, actual_departure_ts,
    (epoch(actual_departure_ts) - epoch(order_ts)) / 3600 AS dispatch_hours
FROM bookings b LEFT JOIN departures d
    ON d.order_id = b.order_id
    AND actual_departure_ts BETWEEN order_ts AND order_ts + INTERVAL 24 HOUR
