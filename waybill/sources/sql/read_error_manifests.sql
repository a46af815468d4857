-- uses: manifests
SELECT file_name, coalesce(entry_no, 0) AS entry_no, ingest_date,
    CASE WHEN document IS NULL THEN 'unreadable'
         WHEN (document->>'injected_error_count')::BIGINT
            = count(entry_no) OVER (PARTITION BY file_name) THEN 'ok'
         ELSE 'miscounted' END AS manifest_state,
    (document->>'injected_error_count')::BIGINT AS declared_count,
    (document->>'$.config.error_rate')::DOUBLE AS error_rate,
    entity, error_code, pk_value, field_name, detail
FROM documents LEFT JOIN listed_faults USING (file_name, ingest_date)
