-- uses: layers
WITH layered AS (
    SELECT 'raw' AS layer, nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
        t_order_ts AS order_ts, service_level, t_total_weight_kg AS total_weight_kg,
        t_num_packages AS num_packages
    FROM typed_orders
    UNION ALL BY NAME SELECT 'processed' AS layer, * FROM processed_orders
    UNION ALL BY NAME SELECT 'current' AS layer, * FROM current_orders
),
counted AS (
    SELECT layer, count(copies) AS rows_checked,
        count(copies) - count(order_id) AS "complete:order_id",
        count(copies) - count(customer_id) AS "complete:customer_id",
        count(copies) - count(order_ts) AS "complete:order_ts",
        count(order_id) FILTER (copies > 1) AS "unique:order_id",
        count(copies) - count(*) FILTER (service_level IN ('standard', 'express', 'same_day'))
            AS "values:service_level",
        count(copies) - count(*) FILTER (total_weight_kg > 0) AS "values:total_weight_kg",
        count(copies) - count(*) FILTER (num_packages > 0) AS "values:num_packages"
    FROM (SELECT unnest(['raw', 'processed', 'current']) AS layer)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY layer, order_id) AS copies FROM layered)
        USING (layer)
    GROUP BY layer
)
SELECT layer, rule_name, rows_checked, failing_rows, failing_rows = 0 AS passed,
    avg(passed::INTEGER) OVER (PARTITION BY layer) AS score
FROM (UNPIVOT counted ON COLUMNS('.*:.*') INTO NAME rule_name VALUE failing_rows)
