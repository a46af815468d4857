-- uses: layers, manifests
WITH judged AS (
    SELECT f.ingest_date, f.entity, error_code,
        error_code = 'E02' OR reasons IS NOT NULL AS is_detected,
        contains(';' || reasons, ';' || error_code || ':') AS has_code
    FROM listed_faults f
    SEMI JOIN row_counts USING (entity, ingest_date)
    LEFT JOIN quarantined q
        ON q.entity = f.entity AND q.ingest_date = f.ingest_date
        AND record_key = nullif(pk_value, '')
    WHERE error_code IS NOT NULL
)
SELECT ingest_date, entity, error_code, count(*) AS listed,
    count(*) FILTER (is_detected) AS detected, count(*) FILTER (NOT is_detected) AS missed,
    count(*) FILTER (has_code) AS same_code
FROM judged GROUP BY ALL
