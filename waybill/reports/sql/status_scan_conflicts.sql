-- uses: layers
SELECT shipment_id, status,
    CASE WHEN status = 'delivered' AND count(*) FILTER (event_type = 'delivered') = 0
            THEN 'no_delivery_scan'
         WHEN status = 'returned' AND count(*) FILTER (event_type = 'returned') = 0
            THEN 'no_return_scan'
         WHEN status NOT IN ('delivered', 'returned')
            AND bool_or(event_type IN ('delivered', 'returned')) THEN 'closed_by_scan'
         WHEN status = 'created' AND count(event_id) > 0 THEN 'moving_unreported' END AS conflict,
    count(event_id) AS scans, max(event_ts) AS last_scan_ts
FROM current_shipments LEFT JOIN scans USING (shipment_id)
GROUP BY shipment_id, status HAVING conflict IS NOT NULL
