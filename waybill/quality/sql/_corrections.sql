progress(status, step) AS (
    VALUES ('created', 0), ('in_transit', 1), ('delayed', 1), ('lost', 2), ('delivered', 3),
        ('returned', 4)
),
corrections AS (
    SELECT c.*, progress.step, (
        SELECT arg_max(s.status, s.ingest_date) FROM processed_shipments s
        WHERE s.shipment_id = c.shipment_id AND s.ingest_date <= c.ingest_date
    ) AS feed_status
    FROM status_corrections c LEFT JOIN progress ON c.status = progress.status
),
judged_corrections AS (
    SELECT *, CASE
        WHEN coalesce(shipment_id, '') = '' THEN 'missing_shipment'
        WHEN step IS NULL THEN 'invalid_status'
        WHEN feed_status IS NULL THEN 'unknown_shipment'
        WHEN EXISTS (
            FROM corrections later
            WHERE later.shipment_id = c.shipment_id AND later.step IS NOT NULL
                AND (later.ingest_date, later.correction_id) > (c.ingest_date, c.correction_id)
        ) THEN 'superseded'
        WHEN EXISTS (
            FROM processed_shipments s
            WHERE s.shipment_id = c.shipment_id AND s.ingest_date > c.ingest_date
        ) THEN 'overtaken'
        ELSE 'in_force'
    END AS outcome
    FROM corrections c
)
