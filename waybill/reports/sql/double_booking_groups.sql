-- uses: layers
WITH RECURSIVE links AS (
    SELECT a.order_id, b.order_id AS other_id, b.order_ts AS other_ts
    FROM current_orders a JOIN current_orders b USING (customer_id, origin_warehouse_id)
    WHERE a.order_id <> b.order_id AND abs(epoch(a.order_ts) - epoch(b.order_ts)) <= 600
        AND (a.destination_postal_code = b.destination_postal_code
            OR a.total_weight_kg = b.total_weight_kg)
),
reached AS (
    FROM links
    UNION
    SELECT r.order_id, l.other_id, l.other_ts FROM reached r JOIN links l ON l.order_id = r.other_id
)
SELECT order_id, first(other_id ORDER BY other_ts, other_id) AS group_id, count(*) AS group_size,
    group_id <> order_id AS is_repeat
FROM reached GROUP BY order_id
