-- uses: layers
WITH order_layers AS (
    SELECT 'raw' AS layer, ingest_date, nullif(order_id, '') AS order_id,
        nullif(customer_id, '') AS customer_id, t_order_ts AS order_ts, service_level,
        t_total_weight_kg AS total_weight_kg, t_num_packages AS num_packages
    FROM typed_orders
    UNION ALL BY NAME SELECT 'processed' AS layer, * FROM processed_orders
),
shipment_layers AS (
    SELECT 'raw' AS layer, ingest_date, nullif(shipment_id, '') AS shipment_id,
        nullif(order_id, '') AS order_id, nullif(route_id, '') AS route_id, status,
        t_cost_eur AS cost_eur
    FROM typed_shipments
    UNION ALL BY NAME SELECT 'processed' AS layer, * FROM processed_shipments
),
verdicts AS (
    SELECT 'orders' AS entity, layer, ingest_date, MAP {
        'complete:order_id': order_id IS NOT NULL,
        'unique:order_id': count(order_id) OVER (PARTITION BY layer, ingest_date, order_id) <= 1,
        'complete:customer_id': customer_id IS NOT NULL,
        'complete:order_ts': order_ts IS NOT NULL,
        'values:service_level': service_level IN ('standard', 'express', 'same_day'),
        'values:total_weight_kg': total_weight_kg > 0,
        'values:num_packages': num_packages > 0
    } AS kept
    FROM order_layers
    UNION ALL
    SELECT 'shipments', layer, ingest_date, MAP {
        'complete:shipment_id': shipment_id IS NOT NULL,
        'unique:shipment_id':
            count(shipment_id) OVER (PARTITION BY layer, ingest_date, shipment_id) <= 1,
        'complete:order_id': order_id IS NOT NULL,
        'complete:route_id': route_id IS NOT NULL,
        'values:status':
            status IN ('created', 'in_transit', 'delivered', 'delayed', 'lost', 'returned'),
        'values:cost_eur': cost_eur > 0
    }
    FROM shipment_layers
),
counted AS (
    SELECT entity, layer, ingest_date, verdict.key AS rule_name, count(*) AS rows_checked,
        count(*) FILTER (verdict.value IS NOT TRUE) AS failing_rows
    FROM (SELECT *, unnest(map_entries(kept)) AS verdict FROM verdicts)
    GROUP BY ALL
)
SELECT *, failing_rows = 0 AS passed,
    avg(passed::INTEGER) OVER (PARTITION BY entity, layer, ingest_date) AS score
FROM counted
