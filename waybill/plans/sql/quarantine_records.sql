-- uses: layers
SELECT entity, ingest_date, record_key, source_file, reasons AS error_reasons FROM quarantined
