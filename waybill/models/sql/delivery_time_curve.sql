-- uses: layers
WITH durations AS (
    SELECT carrier, actual_delivery_ts IS NOT NULL AS arrived,
        ceil((epoch(coalesce(actual_delivery_ts, ingest_date + 1)) - epoch(actual_departure_ts))
            / 3600)::BIGINT AS hours
    FROM current_facts
),
steps AS (
    SELECT carrier, hours AS elapsed_hours,
        (SELECT count(*) FROM durations WHERE carrier = d.carrier AND hours >= d.hours) AS at_risk,
        count(*) AS arrivals
    FROM durations d WHERE arrived AND hours > 0 GROUP BY d.carrier, d.hours
)
SELECT *, product(1 - arrivals / at_risk) OVER (PARTITION BY carrier ORDER BY elapsed_hours)
    AS still_under_way
FROM steps
