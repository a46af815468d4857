-- uses: layers
WITH due(table_name, ingest_date, record_key) AS (
    SELECT 'dim_warehouse', ingest_date, warehouse_id FROM processed_warehouses
    UNION ALL SELECT 'dim_route', ingest_date, route_id FROM processed_routes
    UNION ALL SELECT 'fact_shipments', ingest_date, shipment_id FROM processed_shipments
),
published(table_name, ingest_date, record_key) AS (
    SELECT 'dim_warehouse', ingest_date, warehouse_id FROM processed_warehouses
    UNION ALL SELECT 'dim_route', ingest_date, route_id FROM route_dimension
    UNION ALL SELECT 'fact_shipments', ingest_date, shipment_id FROM facts
),
compared AS (
    SELECT *, 'processed' AS kind FROM due
    UNION ALL SELECT *, 'curated' FROM published
    UNION ALL SELECT *, 'missing' FROM (FROM due EXCEPT ALL FROM published)
    UNION ALL SELECT *, 'surplus' FROM (FROM published EXCEPT ALL FROM due)
)
SELECT table_name, ingest_date,
    count(*) FILTER (kind = 'processed') AS processed_rows,
    count(*) FILTER (kind = 'curated') AS curated_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'surplus') AS surplus_rows,
    bool_and(kind IN ('processed', 'curated')) AS is_reconciled
FROM compared GROUP BY table_name, ingest_date
