-- uses: layers
WITH days AS (
    SELECT ingest_date AS later, lag(ingest_date) OVER (ORDER BY ingest_date) AS earlier
    FROM (SELECT DISTINCT ingest_date FROM raw_routes)
),
compared AS (
    SELECT DISTINCT route_id, earlier, later
    FROM processed_routes JOIN days ON ingest_date IN (earlier, later) WHERE earlier IS NOT NULL
),
changes AS (
    SELECT c.route_id, later, b.route_id IS NOT NULL AS was, n.route_id IS NOT NULL AS is_now,
        EXISTS (
            FROM quarantined q WHERE entity = 'routes' AND record_key = c.route_id
                AND q.ingest_date IN (earlier, later)
        ) AS rejected,
        nullif(concat_ws(',',
            if(b.origin_warehouse_id <> n.origin_warehouse_id, 'origin_warehouse_id', NULL),
            if(b.destination_city <> n.destination_city, 'destination_city', NULL),
            if(b.destination_province <> n.destination_province, 'destination_province', NULL),
            if(b.distance_km <> n.distance_km, 'distance_km', NULL),
            if(b.expected_transit_hours <> n.expected_transit_hours, 'expected_transit_hours', NULL),
            if(b.carrier <> n.carrier, 'carrier', NULL)
        ), '') AS changed_fields
    FROM compared c
    LEFT JOIN processed_routes b ON b.route_id = c.route_id AND b.ingest_date = earlier
    LEFT JOIN processed_routes n ON n.route_id = c.route_id AND n.ingest_date = later
)
SELECT route_id, later AS ingest_date,
    CASE WHEN NOT was THEN if(rejected, 'restored', 'added')
         WHEN NOT is_now THEN if(rejected, 'quarantined', 'removed')
         ELSE 'changed' END AS change_type,
    changed_fields
FROM changes WHERE was <> is_now OR changed_fields IS NOT NULL
