-- uses: layers
WITH faults AS (
    SELECT entity, ingest_date,
        unnest(if(copy_no > 1, ['E02:' || key_name], string_split(reasons, ';'))) AS reason
    FROM records WHERE copy_no > 1 OR reasons <> ''
)
SELECT entity, ingest_date, split_part(reason, ':', 1) AS error_code,
    split_part(reason, ':', 2) AS field_name, count(*) AS row_count,
    count(*) / any_value(raw_rows) AS share_of_raw
FROM faults JOIN row_counts USING (entity, ingest_date) GROUP BY 1, 2, 3, 4
