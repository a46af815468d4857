-- uses: layers
SELECT grouping(f.carrier, f.service_level, f.origin_warehouse_id)::INTEGER AS rolled_up,
    coalesce(f.carrier, '*') AS carrier, coalesce(f.service_level, '*') AS service_level,
    coalesce(f.origin_warehouse_id, '*') AS origin_warehouse_id, count(*) AS shipments,
    count(DISTINCT customer_id) AS customers, count(actual_delivery_ts) AS delivered,
    count(*) FILTER (on_time) AS on_time_deliveries, count(*) FILTER (is_incident) AS incidents,
    sum(cost_eur) AS total_cost_eur, avg(delivery_delay_hours) AS avg_delay_hours
FROM current_facts f
GROUP BY CUBE (f.carrier, f.service_level, f.origin_warehouse_id) HAVING count(*) > 0
