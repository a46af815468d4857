-- uses: layers, conventions
WITH audited (entity, field_name) AS (
    SELECT 'warehouses', unnest(['warehouse_id', 'country_code', 'opened_date'])
    UNION ALL SELECT 'routes', unnest(['route_id', 'distance_km'])
    UNION ALL SELECT 'orders', unnest(
        ['order_id', 'customer_id', 'destination_postal_code', 'order_ts', 'declared_value_eur'])
    UNION ALL SELECT 'shipments', 'shipment_id'
    UNION ALL SELECT 'delivery_events', 'event_id'
)
SELECT entity, field_name, count(*) FILTER (reasons = '') AS rows_checked,
    count(*) FILTER (reasons = '' AND NOT kept) AS violations,
    min(record_key) FILTER (reasons = '' AND NOT kept) AS first_key
FROM audited LEFT JOIN conventions USING (entity, field_name) GROUP BY ALL
