-- The layers. For each entity:
--   typed_*      every raw row, with a t_ column for each typed value
--   checked_*    the same with the row's own faults and its place among the copies of its key
--   judged_*     the same with all reasons, broken references included
--   processed_*  the kept rows without reasons, typed
typed_warehouses AS (
    SELECT *,
        CASE WHEN regexp_full_match(capacity_packages, ' *[+-]?\d+ *')
             THEN try_cast(capacity_packages AS INTEGER) END AS t_capacity_packages,
        CASE WHEN regexp_full_match(opened_date, '\d{4}-\d\d-\d\d')
             THEN try_cast(opened_date AS DATE) END AS t_opened_date,
        CASE WHEN lower(is_active) IN ('true', '1') THEN true
             WHEN lower(is_active) IN ('false', '0') THEN false END AS t_is_active
    FROM raw_warehouses
),
checked_warehouses AS (
    SELECT *,
        concat_ws(';',
            CASE WHEN coalesce(warehouse_id, '') = '' THEN 'E01:warehouse_id:obligatorio_vacio' END,
            CASE WHEN coalesce(name, '') = '' THEN 'E01:name:obligatorio_vacio' END,
            CASE WHEN coalesce(city, '') = '' THEN 'E01:city:obligatorio_vacio' END,
            CASE WHEN coalesce(province, '') = '' THEN 'E01:province:obligatorio_vacio' END,
            CASE WHEN coalesce(country_code, '') = '' THEN 'E01:country_code:obligatorio_vacio' END,
            CASE WHEN coalesce(capacity_packages, '') = ''
                 THEN 'E01:capacity_packages:obligatorio_vacio'
                 WHEN t_capacity_packages IS NULL THEN 'E07:capacity_packages:no_parseable' END,
            CASE WHEN coalesce(opened_date, '') = '' THEN 'E01:opened_date:obligatorio_vacio'
                 WHEN t_opened_date IS NULL THEN 'E07:opened_date:no_parseable' END,
            CASE WHEN coalesce(is_active, '') = '' THEN 'E01:is_active:obligatorio_vacio'
                 WHEN t_is_active IS NULL THEN 'E07:is_active:no_parseable' END,
            CASE WHEN t_capacity_packages <= 0
                 THEN 'E04:capacity_packages:fuera_de_rango' END
        ) AS own_reasons,
        CASE WHEN warehouse_id <> '' THEN row_number() OVER (
            PARTITION BY warehouse_id, ingest_date ORDER BY
            name, city, province, country_code, capacity_packages, opened_date, is_active,
            _source_file, _load_ts, _batch_id
        ) ELSE 1 END AS copy_no
    FROM typed_warehouses
),
judged_warehouses AS (
    SELECT *, own_reasons AS reasons FROM checked_warehouses
),
processed_warehouses AS (
    SELECT
        warehouse_id, name, city, province, country_code,
        t_capacity_packages AS capacity_packages, t_opened_date AS opened_date,
        t_is_active AS is_active, ingest_date, _source_file AS source_file
    FROM judged_warehouses WHERE copy_no = 1 AND reasons = ''
),
typed_routes AS (
    SELECT *,
        CASE WHEN regexp_full_match(distance_km, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(distance_km AS DOUBLE))
             THEN try_cast(distance_km AS DOUBLE) END AS t_distance_km,
        CASE WHEN regexp_full_match(expected_transit_hours, ' *[+-]?\d+ *')
             THEN try_cast(expected_transit_hours AS INTEGER) END AS t_expected_transit_hours
    FROM raw_routes
),
checked_routes AS (
    SELECT *,
        concat_ws(';',
            CASE WHEN coalesce(route_id, '') = '' THEN 'E01:route_id:obligatorio_vacio' END,
            CASE WHEN coalesce(origin_warehouse_id, '') = ''
                 THEN 'E01:origin_warehouse_id:obligatorio_vacio' END,
            CASE WHEN coalesce(destination_city, '') = ''
                 THEN 'E01:destination_city:obligatorio_vacio' END,
            CASE WHEN coalesce(destination_province, '') = ''
                 THEN 'E01:destination_province:obligatorio_vacio' END,
            CASE WHEN coalesce(distance_km, '') = '' THEN 'E01:distance_km:obligatorio_vacio'
                 WHEN t_distance_km IS NULL THEN 'E07:distance_km:no_parseable' END,
            CASE WHEN coalesce(expected_transit_hours, '') = ''
                 THEN 'E01:expected_transit_hours:obligatorio_vacio'
                 WHEN t_expected_transit_hours IS NULL THEN 'E07:expected_transit_hours:no_parseable' END,
            CASE WHEN coalesce(carrier, '') = '' THEN 'E01:carrier:obligatorio_vacio' END,
            CASE WHEN carrier NOT IN ('', 'TransIberia', 'RapidCargo', 'EuroLink', 'LogiFast')
                 THEN 'E06:carrier:fuera_de_enum' END,
            CASE WHEN t_distance_km <= 0 OR t_distance_km > 5000
                 THEN 'E04:distance_km:fuera_de_rango' END,
            CASE WHEN t_expected_transit_hours NOT BETWEEN 1 AND 168
                 THEN 'E04:expected_transit_hours:fuera_de_rango' END
        ) AS own_reasons,
        CASE WHEN route_id <> '' THEN row_number() OVER (
            PARTITION BY route_id, ingest_date ORDER BY
            origin_warehouse_id, destination_city, destination_province, distance_km,
            expected_transit_hours, carrier, _source_file, _load_ts, _batch_id
        ) ELSE 1 END AS copy_no
    FROM typed_routes
),
judged_routes AS (
    SELECT *, concat_ws(';', nullif(own_reasons, ''),
        CASE WHEN c.origin_warehouse_id IS NOT NULL AND NOT EXISTS (
            FROM processed_warehouses p
            WHERE p.warehouse_id = c.origin_warehouse_id AND p.ingest_date = c.ingest_date
        ) THEN 'E03:origin_warehouse_id:fk_rota' END
    ) AS reasons
    FROM checked_routes c
),
processed_routes AS (
    SELECT
        route_id, origin_warehouse_id, destination_city, destination_province,
        t_distance_km AS distance_km, t_expected_transit_hours AS expected_transit_hours, carrier,
        ingest_date, _source_file AS source_file
    FROM judged_routes WHERE copy_no = 1 AND reasons = ''
),
typed_orders AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try_strptime(order_ts, '%Y-%m-%dT%H:%M:%SZ') END AS t_order_ts,
        CASE WHEN regexp_full_match(num_packages, ' *[+-]?\d+ *')
             THEN try_cast(num_packages AS INTEGER) END AS t_num_packages,
        CASE WHEN regexp_full_match(total_weight_kg, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(total_weight_kg AS DOUBLE))
             THEN try_cast(total_weight_kg AS DOUBLE) END AS t_total_weight_kg,
        CASE WHEN regexp_full_match(declared_value_eur, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(declared_value_eur AS DOUBLE))
             THEN try_cast(declared_value_eur AS DOUBLE) END AS t_declared_value_eur
    FROM raw_orders
),
checked_orders AS (
    SELECT *,
        concat_ws(';',
            CASE WHEN coalesce(order_id, '') = '' THEN 'E01:order_id:obligatorio_vacio' END,
            CASE WHEN coalesce(customer_id, '') = '' THEN 'E01:customer_id:obligatorio_vacio' END,
            CASE WHEN coalesce(order_ts, '') = '' THEN 'E01:order_ts:obligatorio_vacio'
                 WHEN t_order_ts IS NULL THEN 'E07:order_ts:no_parseable' END,
            CASE WHEN coalesce(origin_warehouse_id, '') = ''
                 THEN 'E01:origin_warehouse_id:obligatorio_vacio' END,
            CASE WHEN coalesce(destination_city, '') = ''
                 THEN 'E01:destination_city:obligatorio_vacio' END,
            CASE WHEN coalesce(destination_postal_code, '') = ''
                 THEN 'E01:destination_postal_code:obligatorio_vacio' END,
            CASE WHEN coalesce(num_packages, '') = '' THEN 'E01:num_packages:obligatorio_vacio'
                 WHEN t_num_packages IS NULL THEN 'E07:num_packages:no_parseable' END,
            CASE WHEN coalesce(total_weight_kg, '') = ''
                 THEN 'E01:total_weight_kg:obligatorio_vacio'
                 WHEN t_total_weight_kg IS NULL THEN 'E07:total_weight_kg:no_parseable' END,
            CASE WHEN coalesce(service_level, '') = ''
                 THEN 'E01:service_level:obligatorio_vacio' END,
            CASE WHEN service_level NOT IN ('', 'standard', 'express', 'same_day')
                 THEN 'E06:service_level:fuera_de_enum' END,
            CASE WHEN t_num_packages NOT BETWEEN 1 AND 200
                 THEN 'E04:num_packages:fuera_de_rango' END,
            CASE WHEN t_total_weight_kg <= 0 OR t_total_weight_kg > 5000
                 THEN 'E04:total_weight_kg:fuera_de_rango' END
        ) AS own_reasons,
        CASE WHEN order_id <> '' THEN row_number() OVER (
            PARTITION BY order_id, ingest_date ORDER BY
            customer_id, order_ts, origin_warehouse_id, destination_city, destination_postal_code,
            num_packages, total_weight_kg, declared_value_eur, service_level, _source_file,
            _load_ts, _batch_id
        ) ELSE 1 END AS copy_no
    FROM typed_orders
),
judged_orders AS (
    SELECT *, concat_ws(';', nullif(own_reasons, ''),
        CASE WHEN c.origin_warehouse_id IS NOT NULL AND NOT EXISTS (
            FROM processed_warehouses p
            WHERE p.warehouse_id = c.origin_warehouse_id AND p.ingest_date = c.ingest_date
        ) THEN 'E03:origin_warehouse_id:fk_rota' END
    ) AS reasons
    FROM checked_orders c
),
processed_orders AS (
    SELECT
        order_id, customer_id, t_order_ts AS order_ts, origin_warehouse_id, destination_city,
        destination_postal_code, t_num_packages AS num_packages,
        t_total_weight_kg AS total_weight_kg, t_declared_value_eur AS declared_value_eur,
        service_level, ingest_date, _source_file AS source_file
    FROM judged_orders WHERE copy_no = 1 AND reasons = ''
),
typed_shipments AS (
    SELECT *,
        CASE WHEN regexp_full_match(planned_departure_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try_strptime(planned_departure_ts, '%Y-%m-%dT%H:%M:%SZ') END AS t_planned_departure_ts,
        CASE WHEN regexp_full_match(planned_delivery_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try_strptime(planned_delivery_ts, '%Y-%m-%dT%H:%M:%SZ') END AS t_planned_delivery_ts,
        CASE WHEN regexp_full_match(actual_departure_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try_strptime(actual_departure_ts, '%Y-%m-%dT%H:%M:%SZ') END AS t_actual_departure_ts,
        CASE WHEN regexp_full_match(actual_delivery_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try_strptime(actual_delivery_ts, '%Y-%m-%dT%H:%M:%SZ') END AS t_actual_delivery_ts,
        CASE WHEN regexp_full_match(cost_eur, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(cost_eur AS DOUBLE))
             THEN try_cast(cost_eur AS DOUBLE) END AS t_cost_eur
    FROM raw_shipments
),
checked_shipments AS (
    SELECT *,
        concat_ws(';',
            CASE WHEN coalesce(shipment_id, '') = '' THEN 'E01:shipment_id:obligatorio_vacio' END,
            CASE WHEN coalesce(order_id, '') = '' THEN 'E01:order_id:obligatorio_vacio' END,
            CASE WHEN coalesce(route_id, '') = '' THEN 'E01:route_id:obligatorio_vacio' END,
            CASE WHEN coalesce(planned_departure_ts, '') = ''
                 THEN 'E01:planned_departure_ts:obligatorio_vacio'
                 WHEN t_planned_departure_ts IS NULL THEN 'E07:planned_departure_ts:no_parseable' END,
            CASE WHEN coalesce(planned_delivery_ts, '') = ''
                 THEN 'E01:planned_delivery_ts:obligatorio_vacio'
                 WHEN t_planned_delivery_ts IS NULL THEN 'E07:planned_delivery_ts:no_parseable' END,
            CASE WHEN coalesce(status, '') = '' THEN 'E01:status:obligatorio_vacio' END,
            CASE WHEN coalesce(cost_eur, '') = '' THEN 'E01:cost_eur:obligatorio_vacio'
                 WHEN t_cost_eur IS NULL THEN 'E07:cost_eur:no_parseable' END,
            CASE WHEN status NOT IN ('', 'created', 'in_transit', 'delivered', 'delayed', 'lost',
                                 'returned')
                 THEN 'E06:status:fuera_de_enum' END,
            CASE WHEN t_cost_eur <= 0
                 THEN 'E04:cost_eur:fuera_de_rango' END,
            CASE WHEN t_planned_delivery_ts <= t_planned_departure_ts
                 THEN 'E05:planned_delivery_ts:incoherencia_temporal' END,
            CASE WHEN t_actual_delivery_ts <= t_actual_departure_ts
                 THEN 'E05:actual_delivery_ts:incoherencia_temporal' END
        ) AS own_reasons,
        CASE WHEN shipment_id <> '' THEN row_number() OVER (
            PARTITION BY shipment_id, ingest_date ORDER BY
            order_id, route_id, planned_departure_ts, planned_delivery_ts, actual_departure_ts,
            actual_delivery_ts, status, cost_eur, _source_file, _load_ts, _batch_id
        ) ELSE 1 END AS copy_no
    FROM typed_shipments
),
judged_shipments AS (
    SELECT *, concat_ws(';', nullif(own_reasons, ''),
        CASE WHEN c.order_id IS NOT NULL AND NOT EXISTS (
            FROM processed_orders p
            WHERE p.order_id = c.order_id AND p.ingest_date = c.ingest_date
        ) THEN 'E03:order_id:fk_rota' END,
        CASE WHEN c.route_id IS NOT NULL AND NOT EXISTS (
            FROM processed_routes p
            WHERE p.route_id = c.route_id AND p.ingest_date = c.ingest_date
        ) THEN 'E03:route_id:fk_rota' END
    ) AS reasons
    FROM checked_shipments c
),
processed_shipments AS (
    SELECT
        shipment_id, order_id, route_id, t_planned_departure_ts AS planned_departure_ts,
        t_planned_delivery_ts AS planned_delivery_ts,
        t_actual_departure_ts AS actual_departure_ts, t_actual_delivery_ts AS actual_delivery_ts,
        status, t_cost_eur AS cost_eur, ingest_date, _source_file AS source_file
    FROM judged_shipments WHERE copy_no = 1 AND reasons = ''
),
typed_delivery_events AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') END AS t_event_ts
    FROM raw_delivery_events
),
checked_delivery_events AS (
    SELECT *,
        concat_ws(';',
            CASE WHEN coalesce(event_id, '') = '' THEN 'E01:event_id:obligatorio_vacio' END,
            CASE WHEN coalesce(shipment_id, '') = '' THEN 'E01:shipment_id:obligatorio_vacio' END,
            CASE WHEN coalesce(event_ts, '') = '' THEN 'E01:event_ts:obligatorio_vacio'
                 WHEN t_event_ts IS NULL THEN 'E07:event_ts:no_parseable' END,
            CASE WHEN coalesce(event_type, '') = '' THEN 'E01:event_type:obligatorio_vacio' END,
            CASE WHEN coalesce(location_city, '') = ''
                 THEN 'E01:location_city:obligatorio_vacio' END,
            CASE WHEN event_type NOT IN ('', 'pickup', 'depart_warehouse', 'in_transit',
                                     'arrival_hub', 'out_for_delivery', 'delivered',
                                     'delivery_failed', 'returned')
                 THEN 'E06:event_type:fuera_de_enum' END
        ) AS own_reasons,
        CASE WHEN event_id <> '' THEN row_number() OVER (
            PARTITION BY event_id, ingest_date ORDER BY
            shipment_id, event_ts, event_type, location_city, notes, _source_file, _load_ts,
            _batch_id
        ) ELSE 1 END AS copy_no
    FROM typed_delivery_events
),
judged_delivery_events AS (
    SELECT *, concat_ws(';', nullif(own_reasons, ''),
        CASE WHEN c.shipment_id IS NOT NULL AND NOT EXISTS (
            FROM processed_shipments p
            WHERE p.shipment_id = c.shipment_id AND p.ingest_date = c.ingest_date
        ) THEN 'E03:shipment_id:fk_rota' END
    ) AS reasons
    FROM checked_delivery_events c
),
processed_delivery_events AS (
    SELECT
        event_id, shipment_id, t_event_ts AS event_ts, event_type, location_city,
        nullif(notes, '') AS notes, ingest_date, _source_file AS source_file
    FROM judged_delivery_events WHERE copy_no = 1 AND reasons = ''
),
-- Every raw row of every entity, with its verdict.
records AS (
    SELECT 'warehouses' AS entity, 'warehouse_id' AS key_name, warehouse_id AS record_key,
        ingest_date, _source_file AS source_file, copy_no, own_reasons, reasons,
        [warehouse_id, name, city, province, country_code, capacity_packages, opened_date,
         is_active] AS texts
    FROM judged_warehouses
    UNION ALL
    SELECT 'routes' AS entity, 'route_id' AS key_name, route_id AS record_key,
        ingest_date, _source_file AS source_file, copy_no, own_reasons, reasons,
        [route_id, origin_warehouse_id, destination_city, destination_province, distance_km,
         expected_transit_hours, carrier] AS texts
    FROM judged_routes
    UNION ALL
    SELECT 'orders' AS entity, 'order_id' AS key_name, order_id AS record_key,
        ingest_date, _source_file AS source_file, copy_no, own_reasons, reasons,
        [order_id, customer_id, order_ts, origin_warehouse_id, destination_city,
         destination_postal_code, num_packages, total_weight_kg, declared_value_eur, service_level] AS texts
    FROM judged_orders
    UNION ALL
    SELECT 'shipments' AS entity, 'shipment_id' AS key_name, shipment_id AS record_key,
        ingest_date, _source_file AS source_file, copy_no, own_reasons, reasons,
        [shipment_id, order_id, route_id, planned_departure_ts, planned_delivery_ts,
         actual_departure_ts, actual_delivery_ts, status, cost_eur] AS texts
    FROM judged_shipments
    UNION ALL
    SELECT 'delivery_events' AS entity, 'event_id' AS key_name, event_id AS record_key,
        ingest_date, _source_file AS source_file, copy_no, own_reasons, reasons,
        [event_id, shipment_id, event_ts, event_type, location_city, notes] AS texts
    FROM judged_delivery_events
),
quarantined AS (
    SELECT *, split_part(reasons, ';', 1) AS first_reason
    FROM records WHERE copy_no = 1 AND reasons <> ''
),
row_counts AS (
    SELECT entity, ingest_date, count(*) AS raw_rows,
        count(*) FILTER (copy_no > 1) AS duplicates_removed,
        count(*) FILTER (copy_no = 1 AND reasons <> '') AS quarantined_rows,
        count(*) FILTER (copy_no = 1 AND reasons = '') AS valid_rows
    FROM records GROUP BY ALL
),
route_dimension AS (
    SELECT route_id, origin_warehouse_id, w.city AS origin_city, w.province AS origin_province,
        destination_city, destination_province, distance_km, expected_transit_hours, carrier,
        r.ingest_date
    FROM processed_routes r
    JOIN processed_warehouses w
        ON w.warehouse_id = r.origin_warehouse_id AND w.ingest_date = r.ingest_date
),
facts AS (
    SELECT shipment_id, order_id, route_id, customer_id, o.origin_warehouse_id, o.destination_city,
        carrier, service_level, status, planned_departure_ts, planned_delivery_ts,
        actual_departure_ts, actual_delivery_ts, num_packages, total_weight_kg, distance_km,
        expected_transit_hours, cost_eur,
        (epoch(actual_delivery_ts) - epoch(planned_delivery_ts)) / 3600 AS delivery_delay_hours,
        (epoch(actual_delivery_ts) - epoch(actual_departure_ts)) / 3600 AS actual_transit_hours,
        actual_delivery_ts <= planned_delivery_ts AS on_time,
        status IN ('delayed', 'lost', 'returned') AS is_incident,
        ingest_date
    FROM processed_shipments
    JOIN processed_orders o USING (order_id, ingest_date)
    JOIN processed_routes USING (route_id, ingest_date)
),
current_orders AS (
    FROM processed_orders QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY order_id)
),
current_shipments AS (
    FROM processed_shipments QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY shipment_id)
),
current_facts AS (
    FROM facts QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY shipment_id)
),
scan_rows AS (
    SELECT event_id, shipment_id, t_event_ts AS event_ts, event_type, location_city,
        list_position(['pickup', 'depart_warehouse', 'in_transit', 'arrival_hub',
            'out_for_delivery', 'delivered', 'delivery_failed', 'returned'], event_type) AS step,
        ingest_date - t_event_ts::DATE AS lag_days
    FROM checked_delivery_events WHERE own_reasons = ''
),
scans AS (SELECT DISTINCT * EXCLUDE (lag_days) FROM scan_rows),
timely_scans AS (SELECT DISTINCT * EXCLUDE (lag_days) FROM scan_rows WHERE lag_days BETWEEN 0 AND 14)
