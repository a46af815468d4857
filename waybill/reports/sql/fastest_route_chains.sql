-- uses: layers
WITH RECURSIVE links AS (
    SELECT origin_city AS from_city, r.destination_city AS to_city,
        list_sort(list(date_diff('second', actual_departure_ts, actual_delivery_ts)))
            [(count(*) + 1) // 2] AS direct_seconds
    FROM current_facts JOIN route_dimension r USING (route_id, ingest_date)
    WHERE actual_transit_hours IS NOT NULL AND origin_city <> r.destination_city
    GROUP BY 1, 2
),
-- The quickest walk of each number of legs. A best chain has fewer legs than there are cities.
walks AS (
    SELECT from_city, to_city, direct_seconds AS seconds, 1 AS legs FROM links
    UNION ALL
    SELECT w.from_city, l.to_city, min(seconds + direct_seconds), legs + 1
    FROM walks w JOIN links l ON l.from_city = w.to_city
    WHERE legs < (SELECT count(DISTINCT to_city) FROM links)
    GROUP BY w.from_city, l.to_city, legs
)
SELECT from_city, to_city, min(seconds) AS total_seconds, first(legs ORDER BY seconds, legs) AS legs,
    any_value(direct_seconds) AS direct_seconds
FROM walks LEFT JOIN links USING (from_city, to_city)
WHERE from_city <> to_city GROUP BY 1, 2
