-- uses: layers
SELECT city, from_type, to_type, count(*) AS legs, avg(hours) AS avg_hours,
    quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM (
    SELECT lower(trim(nfc_normalize(location_city), ' ')) AS city, event_type AS from_type,
        lead(event_type) OVER journey AS to_type,
        (epoch(lead(event_ts) OVER journey) - epoch(event_ts)) / 3600 AS hours
    FROM scans
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY event_ts, step, event_id, location_city)
)
WHERE to_type IS NOT NULL GROUP BY ALL
