-- uses: layers
WITH orders_with_departure AS (
    SELECT *, (SELECT min(actual_departure_ts) FROM current_shipments WHERE order_id = o.order_id)
        AS left_at
    FROM current_orders o
)
SELECT warehouse_id, w.ingest_date AS snapshot_date, capacity_packages,
    count(order_id) AS waiting_orders, coalesce(sum(num_packages), 0)::BIGINT AS waiting_packages,
    waiting_packages / capacity_packages AS utilisation,
    (epoch(w.ingest_date + 1) - epoch(min(order_ts))) / 3600 AS oldest_wait_hours
FROM processed_warehouses w
LEFT JOIN orders_with_departure
    ON origin_warehouse_id = warehouse_id AND order_ts < w.ingest_date + 1
    AND coalesce(left_at >= w.ingest_date + 1, true)
GROUP BY warehouse_id, w.ingest_date, capacity_packages
