-- uses: layers
WITH trips AS (
    SELECT carrier, actual_departure_ts AS left_at, actual_delivery_ts AS arrived_at
    FROM current_facts WHERE actual_transit_hours IS NOT NULL
),
loads AS (
    SELECT *, (
        SELECT count(*) FROM trips t
        WHERE t.carrier = d.carrier AND t.left_at <= d.left_at AND d.left_at < t.arrived_at
    ) AS on_the_road
    FROM trips d
)
SELECT carrier, left_at::DATE AS departure_date, count(*) AS departures,
    max(on_the_road) AS peak_shipments, first(left_at ORDER BY on_the_road DESC, left_at) AS peak_ts
FROM loads GROUP BY 1, 2
