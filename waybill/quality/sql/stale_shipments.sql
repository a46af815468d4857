-- uses: layers
WITH last_sent AS (
    FROM judged_shipments WHERE shipment_id <> '' AND copy_no = 1
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY shipment_id)
)
SELECT shipment_id, c.status AS known_status, c.ingest_date AS known_since,
    s.status AS sent_status, s.ingest_date AS sent_on, s.reasons AS error_reasons
FROM last_sent s LEFT JOIN current_shipments c USING (shipment_id)
WHERE s.reasons <> ''
