-- uses: layers
SELECT route_id, origin_city, r.destination_city, r.carrier, count(*) AS delivered_shipments,
    round(avg(actual_transit_hours), 1) AS avg_transit_hours,
    round(avg(r.expected_transit_hours), 1) AS expected_transit_hours,
    round(avg(delivery_delay_hours), 2) AS avg_delay_hours
FROM facts JOIN route_dimension r USING (route_id, ingest_date)
WHERE actual_delivery_ts IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
ORDER BY avg_delay_hours DESC, 1, 2, 3, 4 LIMIT 10
