-- uses: layers
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id, event_type ORDER BY event_ts) AS nth
    FROM scans
),
journeys AS (
    SELECT string_agg(event_type, '>' ORDER BY event_ts, step) FILTER (nth = 1) AS journey,
        max(nth) > 1 AS repeats, (epoch(max(event_ts)) - epoch(min(event_ts))) / 3600 AS span_hours
    FROM numbered GROUP BY shipment_id
)
SELECT journey, count(*) AS shipments, count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (repeats) AS with_repeats, avg(span_hours) AS avg_span_hours,
    journey = 'pickup>depart_warehouse>in_transit>arrival_hub>out_for_delivery>delivered'
        AS is_normal
FROM journeys GROUP BY journey
