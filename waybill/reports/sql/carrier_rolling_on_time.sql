-- uses: layers
WITH delivered AS (
    SELECT carrier, actual_delivery_ts::DATE AS day, on_time::INTEGER AS punctual
    FROM current_facts WHERE actual_delivery_ts IS NOT NULL
)
SELECT carrier, delivery_date, count(*) FILTER (day = delivery_date) AS deliveries,
    avg(punctual) FILTER (day = delivery_date) AS on_time_rate,
    count(*) AS deliveries_7d, avg(punctual) AS on_time_rate_7d
FROM (SELECT DISTINCT carrier, day AS delivery_date FROM delivered) JOIN delivered USING (carrier)
WHERE day BETWEEN delivery_date - 6 AND delivery_date
GROUP BY carrier, delivery_date
