-- uses: layers
SELECT route_id, count(*) AS deliveries,
    quantile_cont(actual_transit_hours, 0.5) AS p50_hours,
    quantile_cont(actual_transit_hours, 0.9) AS p90_hours,
    quantile_cont(actual_transit_hours, 0.99) AS p99_hours,
    avg((actual_transit_hours > expected_transit_hours)::INTEGER) AS over_expected_share
FROM current_facts WHERE actual_transit_hours IS NOT NULL
GROUP BY route_id HAVING count(*) >= 2
