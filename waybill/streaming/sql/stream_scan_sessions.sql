-- uses: layers
WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER stay + INTERVAL 6 HOUR, true) AS opens
    FROM timely_scans WINDOW stay AS (PARTITION BY shipment_id, location_city ORDER BY event_ts)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY shipment_id, location_city ORDER BY event_ts)
        AS session_no
    FROM marked
)
SELECT shipment_id, location_city, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS scans
FROM numbered GROUP BY shipment_id, location_city, session_no
