-- uses: layers
SELECT shipment_id, f.route_id, r.ingest_date AS snapshot_date, r.carrier, r.expected_transit_hours,
    r.carrier <> f.carrier AS carrier_changed,
    (epoch(planned_delivery_ts) - epoch(planned_departure_ts)) / 3600 - r.expected_transit_hours
        AS plan_gap_hours
FROM current_facts f
ASOF LEFT JOIN processed_routes r
    ON f.route_id = r.route_id AND planned_departure_ts::DATE >= r.ingest_date
