-- Each manifest as a JSON document (null if its body is no object), and the faults that it lists.
documents AS (
    SELECT file_name, ingest_date,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END
            AS document
    FROM error_manifests
),
listed_faults AS (
    SELECT file_name, ingest_date, entry_no::INTEGER AS entry_no, entry->>'entity' AS entity,
        entry->>'error_code' AS error_code, entry->>'pk_value' AS pk_value,
        entry->>'field' AS field_name, entry->>'detail' AS detail
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (SELECT *, json_extract(document, '$.errors[*]') AS entries FROM documents)
    )
)
