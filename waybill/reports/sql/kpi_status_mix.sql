-- uses: layers
SELECT service_level, status, count(*) AS shipments
FROM facts GROUP BY ALL ORDER BY service_level, shipments DESC, status
