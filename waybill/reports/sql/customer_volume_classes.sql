-- uses: layers
WITH customers AS (
    SELECT customer_id, count(*) AS order_count, sum(num_packages)::BIGINT AS packages
    FROM current_orders GROUP BY customer_id
),
ranked AS (
    SELECT *, row_number() OVER ranking AS volume_rank, sum(packages) OVER ranking AS held,
        sum(packages) OVER () AS total
    FROM customers WINDOW ranking AS (ORDER BY packages DESC, customer_id)
)
SELECT customer_id, order_count, packages, volume_rank, held / total AS cumulative_share,
    CASE WHEN 100 * (held - packages) < 80 * total THEN 'A'
         WHEN 100 * (held - packages) < 95 * total THEN 'B' ELSE 'C' END AS volume_class
FROM ranked
