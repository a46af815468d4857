-- uses: layers
WITH states AS (
    SELECT *,
        row(name, city, province, country_code, capacity_packages, opened_date, is_active) AS state
    FROM processed_warehouses
),
starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY warehouse_id ORDER BY ingest_date)
)
SELECT warehouse_id, (row_number() OVER history)::INTEGER AS version_no, name, city, province,
    country_code, capacity_packages, opened_date, is_active, ingest_date AS valid_from,
    lead(ingest_date) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY warehouse_id ORDER BY ingest_date)
