-- uses: landing, layers
WITH cells AS (
    SELECT entity, unnest(field_names) AS field_name, unnest(texts) AS text, copy_no
    FROM layouts LEFT JOIN records USING (entity)
),
unparseable (entity, field_name, failed) AS (
    SELECT 'warehouses', unnest(['capacity_packages', 'opened_date', 'is_active']),
        unnest([capacity_packages <> '' AND t_capacity_packages IS NULL,
            opened_date <> '' AND t_opened_date IS NULL, is_active <> '' AND t_is_active IS NULL])
    FROM typed_warehouses UNION ALL
    SELECT 'routes', unnest(['distance_km', 'expected_transit_hours']),
        unnest([distance_km <> '' AND t_distance_km IS NULL,
            expected_transit_hours <> '' AND t_expected_transit_hours IS NULL])
    FROM typed_routes UNION ALL
    SELECT 'orders', unnest(['order_ts', 'num_packages', 'total_weight_kg', 'declared_value_eur']),
        unnest([order_ts <> '' AND t_order_ts IS NULL, num_packages <> '' AND t_num_packages IS NULL,
            total_weight_kg <> '' AND t_total_weight_kg IS NULL,
            declared_value_eur <> '' AND t_declared_value_eur IS NULL])
    FROM typed_orders UNION ALL
    SELECT 'shipments',
        unnest(['planned_departure_ts', 'planned_delivery_ts', 'actual_departure_ts',
            'actual_delivery_ts', 'cost_eur']),
        unnest([planned_departure_ts <> '' AND t_planned_departure_ts IS NULL,
            planned_delivery_ts <> '' AND t_planned_delivery_ts IS NULL,
            actual_departure_ts <> '' AND t_actual_departure_ts IS NULL,
            actual_delivery_ts <> '' AND t_actual_delivery_ts IS NULL,
            cost_eur <> '' AND t_cost_eur IS NULL])
    FROM typed_shipments UNION ALL
    SELECT 'delivery_events', 'event_ts', event_ts <> '' AND t_event_ts IS NULL
    FROM typed_delivery_events
),
commonest AS (
    SELECT DISTINCT ON (entity, field_name) entity, field_name, text AS top_value,
        count(*) AS top_count
    FROM cells WHERE text <> '' GROUP BY 1, 2, 3 ORDER BY top_count DESC, top_value
)
SELECT entity, field_name, count(copy_no) AS row_count, count(copy_no) - count(text) AS null_values,
    count(*) FILTER (text = '') AS empty_values,
    (SELECT count(*) FROM unparseable u
        WHERE failed AND u.entity = c.entity AND u.field_name = c.field_name) AS unparseable_values,
    count(DISTINCT nullif(text, '')) AS distinct_values,
    min(length(nullif(text, '')))::INTEGER AS min_length,
    max(length(nullif(text, '')))::INTEGER AS max_length,
    any_value(top_value) AS top_value, any_value(top_count) AS top_count
FROM cells c LEFT JOIN commonest USING (entity, field_name) GROUP BY c.entity, c.field_name
