-- uses: landing
SELECT entity, ingest_date, file_name, 'batch-test' AS batch_id, count(*) AS raw_rows,
    sum(len(texts) - list_count(texts))::BIGINT AS null_values,
    sum(length(coalesce(array_to_string(texts, ''), '')))::BIGINT AS value_chars
FROM landing_records GROUP BY ALL
