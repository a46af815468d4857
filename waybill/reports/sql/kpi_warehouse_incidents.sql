-- uses: layers
SELECT origin_warehouse_id, city AS warehouse_city, count(*) AS total_shipments,
    count(*) FILTER (is_incident) AS incidents,
    round(100 * incidents / total_shipments, 1) AS incident_pct
FROM facts f
LEFT JOIN processed_warehouses w
    ON warehouse_id = origin_warehouse_id AND w.ingest_date = f.ingest_date
GROUP BY 1, 2 ORDER BY incident_pct DESC, 1, 2
