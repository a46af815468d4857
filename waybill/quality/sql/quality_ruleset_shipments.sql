-- uses: layers
WITH layered AS (
    SELECT 'raw' AS layer, nullif(shipment_id, '') AS shipment_id, nullif(order_id, '') AS order_id,
        nullif(route_id, '') AS route_id, status, t_cost_eur AS cost_eur
    FROM typed_shipments
    UNION ALL BY NAME SELECT 'processed' AS layer, * FROM processed_shipments
    UNION ALL BY NAME SELECT 'current' AS layer, * FROM current_shipments
),
counted AS (
    SELECT layer, count(copies) AS rows_checked,
        count(copies) - count(shipment_id) AS "complete:shipment_id",
        count(copies) - count(order_id) AS "complete:order_id",
        count(copies) - count(route_id) AS "complete:route_id",
        count(shipment_id) FILTER (copies > 1) AS "unique:shipment_id",
        count(copies) - count(*) FILTER (
            status IN ('created', 'in_transit', 'delivered', 'delayed', 'lost', 'returned')
        ) AS "values:status",
        count(copies) - count(*) FILTER (cost_eur > 0) AS "values:cost_eur"
    FROM (SELECT unnest(['raw', 'processed', 'current']) AS layer)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY layer, shipment_id) AS copies FROM layered)
        USING (layer)
    GROUP BY layer
)
SELECT layer, rule_name, rows_checked, failing_rows, failing_rows = 0 AS passed,
    avg(passed::INTEGER) OVER (PARTITION BY layer) AS score
FROM (UNPIVOT counted ON COLUMNS('.*:.*') INTO NAME rule_name VALUE failing_rows)
