-- uses: layers
WITH progress(status, step) AS (
    VALUES ('created', 0), ('in_transit', 1), ('delayed', 1), ('lost', 2), ('delivered', 3),
        ('returned', 4)
),
moves AS (
    SELECT lag(status) OVER life AS from_status, status AS to_status,
        ingest_date - lag(ingest_date) OVER life AS days, step < lag(step) OVER life AS is_backward
    FROM processed_shipments JOIN progress USING (status)
    WINDOW life AS (PARTITION BY shipment_id ORDER BY ingest_date)
)
SELECT from_status, to_status, count(*) AS transitions, avg(days) AS avg_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, is_backward
FROM moves WHERE from_status <> to_status
GROUP BY from_status, to_status, is_backward
