-- uses: layers
WITH weeks AS (SELECT DISTINCT date_trunc('week', ingest_date)::DATE AS week_start FROM facts),
known AS (
    FROM weeks JOIN facts ON ingest_date < week_start + 7
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY week_start, shipment_id)
)
SELECT week_start, carrier, count(*) AS shipments, count(actual_delivery_ts) AS delivered,
    count(*) FILTER (on_time) AS on_time_deliveries, count(*) FILTER (is_incident) AS incidents,
    sum(cost_eur) AS total_cost_eur, avg(delivery_delay_hours) AS avg_delay_hours
FROM known GROUP BY ALL
