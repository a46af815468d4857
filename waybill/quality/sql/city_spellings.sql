WITH spellings AS (
    SELECT spelling, lower(trim(nfc_normalize(spelling), ' ')) AS city, count(*) AS mentions
    FROM (
        SELECT city AS spelling FROM raw_warehouses
        UNION ALL SELECT destination_city FROM raw_routes
        UNION ALL SELECT destination_city FROM raw_orders
        UNION ALL SELECT location_city FROM raw_delivery_events
    )
    WHERE trim(spelling, ' ') <> ''
    GROUP BY spelling
)
SELECT spelling,
    first_value(spelling) OVER (PARTITION BY city ORDER BY mentions DESC, spelling)
        AS preferred_spelling,
    mentions, mentions / sum(mentions) OVER (PARTITION BY city) AS share_of_city
FROM spellings
