-- uses: landing
SELECT ingest_date, count(DISTINCT (entity, file_name)) AS files,
    sum(strlen(line_text) + 1)::BIGINT AS total_bytes,
    (SELECT count(*) FROM error_manifests WHERE ingest_date = l.ingest_date) AS manifests,
    concat_ws(',',
        if(bool_or(entity = 'warehouses'), NULL, 'warehouses'),
        if(bool_or(entity = 'routes'), NULL, 'routes'),
        if(bool_or(entity = 'orders'), NULL, 'orders'),
        if(bool_or(entity = 'shipments'), NULL, 'shipments'),
        if(bool_or(entity = 'delivery_events'), NULL, 'delivery_events')
    ) AS missing_entities,
    CASE WHEN count(DISTINCT entity) < 5 THEN 'error'
         WHEN ingest_date NOT IN (SELECT ingest_date FROM error_manifests) THEN 'warning'
         ELSE 'ready' END AS verdict
FROM landing_lines l GROUP BY ingest_date
