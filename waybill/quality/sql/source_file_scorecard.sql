-- uses: layers
WITH counted AS (
    SELECT entity, ingest_date, source_file, count(*) AS raw_rows,
        count(*) FILTER (copy_no > 1) AS duplicates_removed,
        count(*) FILTER (copy_no = 1 AND own_reasons <> '') AS faulty_rows,
        count(*) FILTER (copy_no = 1 AND own_reasons = '' AND reasons <> '') AS orphaned_rows,
        count(*) FILTER (copy_no = 1 AND reasons = '') AS valid_rows
    FROM records GROUP BY ALL
),
top_faults AS (
    SELECT entity, ingest_date, source_file, first_reason AS top_fault
    FROM quarantined WHERE own_reasons <> ''
    GROUP BY entity, ingest_date, source_file, first_reason
    QUALIFY row_number() OVER (
        PARTITION BY entity, ingest_date, source_file ORDER BY count(*) DESC, first_reason
    ) = 1
)
FROM counted LEFT JOIN top_faults USING (entity, ingest_date, source_file)
