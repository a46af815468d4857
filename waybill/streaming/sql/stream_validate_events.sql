-- uses: layers
SELECT ingest_date, if(reasons = '', 'valid', reasons) AS outcome, count(*) AS row_count
FROM judged_delivery_events GROUP BY ALL
