-- uses: landing
WITH lines AS (
    SELECT *, entity <> 'delivery_events' AS is_csv, NOT is_blank AND NOT is_header AS is_record,
        any_value(csv_values) FILTER (is_header) OVER (PARTITION BY entity, ingest_date, file_name)
            AS header
    FROM split_lines
)
SELECT entity, ingest_date, file_name, count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_blank) AS blank_lines,
    CASE WHEN NOT is_csv THEN 'none' WHEN header = field_names THEN 'ok'
         WHEN list_sort(header) = list_sort(field_names) THEN 'reordered'
         ELSE 'different' END AS header_state,
    count(*) FILTER (is_record AND is_csv AND len(csv_values) < len(field_names)) AS short_lines,
    count(*) FILTER (is_record AND is_csv AND len(csv_values) > len(field_names)) AS long_lines,
    count(*) FILTER (is_record AND csv_values = header) AS repeated_headers,
    count(*) FILTER (is_record AND NOT is_csv AND NOT is_object) AS broken_lines
FROM lines GROUP BY ALL
