-- uses: landing
SELECT texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_ts,
    texts[4] AS origin_warehouse_id, texts[5] AS destination_city,
    texts[6] AS destination_postal_code, texts[7] AS num_packages, texts[8] AS total_weight_kg,
    texts[9] AS declared_value_eur, texts[10] AS service_level, ingest_date, source_file
FROM landing_records WHERE entity = 'orders'
