-- uses: layers
SELECT date_trunc('hour', event_ts) AS window_start, location_city, count(*) AS scans,
    count(*) FILTER (event_type = 'depart_warehouse') AS departures,
    count(*) FILTER (event_type = 'arrival_hub') AS hub_arrivals
FROM timely_scans GROUP BY ALL
