-- uses: layers
WITH days AS (SELECT DISTINCT ingest_date AS as_of_date FROM raw_shipments),
known AS (
    SELECT as_of_date, shipment_id, arg_max(status, ingest_date) AS now,
        arg_max(status, ingest_date) FILTER (ingest_date < as_of_date) AS before
    FROM days JOIN processed_shipments ON ingest_date <= as_of_date GROUP BY 1, 2
)
SELECT as_of_date, status, count(*) FILTER (now = status) AS shipments,
    count(*) FILTER (now = status AND before IS DISTINCT FROM status) AS entered,
    count(*) FILTER (before = status AND now <> status) AS exited
FROM (
    SELECT *, unnest(['created', 'in_transit', 'delivered', 'delayed', 'lost', 'returned']) AS status
    FROM days
) LEFT JOIN known USING (as_of_date)
GROUP BY 1, 2
