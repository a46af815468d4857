-- uses: layers, corrections
SELECT s.shipment_id, coalesce(c.status, s.status) AS status,
    coalesce(c.ingest_date, s.ingest_date) AS status_date, s.status AS feed_status, c.correction_id
FROM processed_shipments s
LEFT JOIN judged_corrections c ON c.shipment_id = s.shipment_id AND c.outcome = 'in_force'
QUALIFY s.ingest_date = max(s.ingest_date) OVER (PARTITION BY s.shipment_id)
