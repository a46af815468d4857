-- uses: layers
WITH RECURSIVE rejected AS (
    SELECT row_number() OVER (ORDER BY entity, ingest_date, texts, source_file) AS row_id, *,
        CASE first_reason WHEN 'E03:origin_warehouse_id:fk_rota' THEN 'warehouses'
            WHEN 'E03:order_id:fk_rota' THEN 'orders' WHEN 'E03:route_id:fk_rota' THEN 'routes'
            WHEN 'E03:shipment_id:fk_rota' THEN 'shipments' END AS parent,
        CASE WHEN entity = 'orders' THEN texts[4] WHEN first_reason = 'E03:route_id:fk_rota'
            THEN texts[3] ELSE texts[2] END AS parent_key
    FROM quarantined
),
trail AS (
    SELECT row_id, entity, ingest_date, 0 AS depth, entity AS root_entity,
        first_reason AS root_reason, record_key AS root_key, parent, parent_key
    FROM rejected
    UNION ALL
    SELECT t.row_id, t.entity, t.ingest_date, depth + 1, p.entity, p.first_reason, p.record_key,
        p.parent, p.parent_key
    FROM trail t JOIN rejected p
        ON p.entity = t.parent AND p.record_key = t.parent_key AND p.ingest_date = t.ingest_date
)
SELECT entity, ingest_date, root_entity, root_reason, count(*) AS row_count,
    count(DISTINCT nullif(root_key, '')) AS root_keys
FROM (FROM trail QUALIFY depth = max(depth) OVER (PARTITION BY row_id)) GROUP BY ALL
