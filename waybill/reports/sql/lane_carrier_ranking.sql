-- uses: layers
SELECT *, row_number() OVER (
    PARTITION BY origin_warehouse_id, city ORDER BY on_time_rate DESC, deliveries DESC, carrier
)::INTEGER AS lane_rank
FROM (
    SELECT origin_warehouse_id, lower(trim(nfc_normalize(destination_city), ' ')) AS city, carrier,
        count(*) AS deliveries, avg(on_time::INTEGER) AS on_time_rate, avg(cost_eur) AS avg_cost_eur
    FROM current_facts WHERE actual_delivery_ts IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
)
