-- The optional values of processed rows that were sent but do not parse.
silent_nulls (entity, ingest_date, record_key, field_name, original_text) AS (
    SELECT 'orders', ingest_date, order_id, 'declared_value_eur', declared_value_eur
    FROM judged_orders
    WHERE copy_no = 1 AND reasons = '' AND declared_value_eur <> '' AND t_declared_value_eur IS NULL
    UNION ALL
    SELECT 'shipments', ingest_date, shipment_id, 'actual_departure_ts', actual_departure_ts
    FROM judged_shipments
    WHERE copy_no = 1 AND reasons = '' AND actual_departure_ts <> ''
        AND t_actual_departure_ts IS NULL
    UNION ALL
    SELECT 'shipments', ingest_date, shipment_id, 'actual_delivery_ts', actual_delivery_ts
    FROM judged_shipments
    WHERE copy_no = 1 AND reasons = '' AND actual_delivery_ts <> '' AND t_actual_delivery_ts IS NULL
)
