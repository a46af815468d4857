-- uses: layers
SELECT carrier, count(*) AS total_shipments, count(*) FILTER (on_time) AS on_time_deliveries,
    round(100 * on_time_deliveries / total_shipments, 1) AS on_time_pct,
    round(100 * avg(on_time::INTEGER), 1) AS on_time_pct_delivered,
    round(avg(delivery_delay_hours), 2) AS avg_delay_hours, round(avg(cost_eur), 2) AS avg_cost_eur
FROM facts GROUP BY carrier ORDER BY on_time_pct DESC, carrier
