-- uses: layers
WITH days AS (
    SELECT entity, ingest_date, coalesce(raw_rows, 0) AS raw_rows,
        coalesce(quarantined_rows, 0) AS quarantined_rows
    FROM (
        SELECT unnest(['warehouses', 'routes', 'orders', 'shipments', 'delivery_events']) AS entity, *
        FROM (SELECT DISTINCT ingest_date FROM row_counts)
    ) LEFT JOIN row_counts USING (entity, ingest_date)
),
compared AS (
    SELECT *, if(count(*) OVER week = 7, sum(raw_rows) OVER week, NULL) AS week_rows,
        sum(quarantined_rows) OVER week AS week_quarantined
    FROM days
    WINDOW week AS (PARTITION BY entity ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT entity, ingest_date, raw_rows, quarantined_rows, week_rows / 7 AS baseline_rows,
    week_quarantined / nullif(week_rows, 0) AS baseline_rate,
    coalesce(14 * raw_rows > 3 * week_rows OR 14 * raw_rows < week_rows, false) AS volume_alert,
    coalesce(quarantined_rows * week_rows > 2 * week_quarantined * raw_rows, false) AS quality_alert
FROM compared
