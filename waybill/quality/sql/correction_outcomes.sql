-- uses: layers, corrections
SELECT correction_id, shipment_id, c.status, ingest_date, feed_status, outcome,
    c.step < before.step AS is_backward
FROM judged_corrections c LEFT JOIN progress before ON before.status = c.feed_status
