-- uses: landing, loaded, layers
WITH figures AS (
    SELECT d.ingest_date,
        coalesce(sum(raw_rows), 0)::BIGINT AS raw_rows,
        coalesce(sum(duplicates_removed), 0)::BIGINT AS duplicates_removed,
        coalesce(sum(quarantined_rows), 0)::BIGINT AS quarantined_rows,
        coalesce(sum(valid_rows), 0)::BIGINT AS valid_rows,
        (SELECT count(*) FROM processed_warehouses WHERE ingest_date = d.ingest_date)
            AS dim_warehouse_rows,
        (SELECT count(*) FROM route_dimension WHERE ingest_date = d.ingest_date) AS dim_route_rows,
        (SELECT count(*) FROM facts WHERE ingest_date = d.ingest_date) AS fact_rows,
        (SELECT coalesce(sum(cost_eur), 0) FROM facts WHERE ingest_date = d.ingest_date)
            AS fact_cost_eur
    FROM complete_dates d LEFT JOIN row_counts USING (ingest_date)
    GROUP BY d.ingest_date
)
SELECT ingest_date, if(raw_rows IS NULL, 'failed', 'succeeded') AS status,
    if(raw_rows IS NULL, 'landing_to_raw', NULL) AS failed_stage, figures.* EXCLUDE (ingest_date)
FROM (SELECT DISTINCT ingest_date FROM landing_lines) LEFT JOIN figures USING (ingest_date)
