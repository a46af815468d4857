-- uses: layers
WITH arrivals (entity, record_key, ingest_date, happened) AS (
    SELECT 'orders', order_id, ingest_date, t_order_ts FROM typed_orders UNION ALL
    SELECT 'delivery_events', event_id, ingest_date, t_event_ts FROM typed_delivery_events
),
firsts AS (
    SELECT DISTINCT ON (entity, record_key) * FROM arrivals
    WHERE record_key <> '' AND happened IS NOT NULL ORDER BY ingest_date, happened
)
SELECT entity, (ingest_date - happened::DATE)::INTEGER AS lag_days, count(*) AS records,
    sum(count(*)) OVER (PARTITION BY entity ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY entity) AS cumulative_share
FROM firsts GROUP BY entity, lag_days
