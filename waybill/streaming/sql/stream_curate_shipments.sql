-- uses: layers
SELECT shipment_id, ingest_date, carrier, service_level, origin_warehouse_id, status, cost_eur,
    delivery_delay_hours, on_time, is_incident
FROM current_facts
