-- uses: layers
SELECT shipment_id, order_id, route_id, f.destination_city AS order_city,
    r.destination_city AS route_city, f.origin_warehouse_id <> r.origin_warehouse_id AS wrong_origin,
    lower(trim(nfc_normalize(order_city), ' ')) <> lower(trim(nfc_normalize(route_city), ' '))
        AS wrong_destination
FROM current_facts f JOIN processed_routes r USING (route_id, ingest_date)
WHERE wrong_origin OR wrong_destination
