-- uses: layers
SELECT time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(hours_back) AS window_start, location_city,
    count(*) AS attempts, count(*) FILTER (event_type = 'delivery_failed') AS failures,
    failures / attempts AS failure_rate, attempts >= 5 AND 5 * failures > attempts AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM timely_scans)
WHERE event_type IN ('delivered', 'delivery_failed') GROUP BY 1, 2
