-- uses: layers
SELECT entity, ingest_date, record_key, count(*) AS copies, count(DISTINCT texts) AS variants,
    arg_min(source_file, copy_no) AS kept_file,
    bool_or(copy_no = 1 AND own_reasons <> '') AND bool_or(copy_no > 1 AND own_reasons = '')
        AS displaced_sound_copy
FROM records WHERE record_key <> '' GROUP BY ALL HAVING count(*) > 1
