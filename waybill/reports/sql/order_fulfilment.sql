-- uses: layers
SELECT order_id, customer_id, count(shipment_id) AS shipments,
    count(actual_delivery_ts) FILTER (status = 'delivered') AS delivered_shipments,
    coalesce(sum(cost_eur), 0) AS total_cost_eur,
    CASE WHEN shipments = 0 THEN 'unshipped'
         WHEN bool_or(status IN ('lost', 'returned')) THEN 'failed'
         WHEN delivered_shipments < shipments THEN 'open'
         WHEN bool_or(actual_delivery_ts > planned_delivery_ts) THEN 'late'
         ELSE 'on_time' END AS outcome,
    CASE WHEN outcome IN ('late', 'on_time')
         THEN (epoch(max(actual_delivery_ts)) - epoch(order_ts)) / 3600 END AS lead_hours
FROM current_orders LEFT JOIN current_shipments USING (order_id)
GROUP BY order_id, customer_id, order_ts
