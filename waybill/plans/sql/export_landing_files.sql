-- uses: layers
WITH exported AS (
    SELECT entity, ingest_date,
        if(entity = 'delivery_events', texts, list_transform(texts, lambda v: nullif(v, ''))) AS texts
    FROM records
)
SELECT entity, ingest_date, count(*) AS row_count,
    sum(len(texts) - list_count(texts))::BIGINT AS null_values,
    sum(len(list_filter(texts, lambda v: v = '')))::BIGINT AS empty_values,
    sum(length(coalesce(array_to_string(texts, ''), '')))::BIGINT AS value_chars
FROM exported GROUP BY ALL
