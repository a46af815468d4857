-- uses: layers
WITH centred AS (
    SELECT carrier, service_level, distance_km, total_weight_kg, cost_eur,
        distance_km - avg(distance_km) OVER tariff AS km,
        total_weight_kg - avg(total_weight_kg) OVER tariff AS kg,
        cost_eur - avg(cost_eur) OVER tariff AS eur
    FROM current_facts WINDOW tariff AS (PARTITION BY carrier, service_level)
),
slopes AS (
    SELECT carrier, service_level,
        CASE WHEN count(DISTINCT km) > 1 AND count(DISTINCT kg) > 1 AND corr(km, kg) ^ 2 < 1 - 1e-12
             THEN sum(km * km) * sum(kg * kg) - sum(km * kg) ^ 2 END AS det,
        (sum(km * eur) * sum(kg * kg) - sum(kg * eur) * sum(km * kg)) / det AS eur_per_km,
        (sum(kg * eur) * sum(km * km) - sum(km * eur) * sum(km * kg)) / det AS eur_per_kg
    FROM centred GROUP BY 1, 2
)
SELECT carrier, service_level, count(*) AS shipments,
    avg(cost_eur - eur_per_km * distance_km - eur_per_kg * total_weight_kg) AS base_eur,
    eur_per_km, eur_per_kg, sqrt(avg((eur - eur_per_km * km - eur_per_kg * kg) ^ 2)) AS rmse_eur
FROM centred JOIN slopes USING (carrier, service_level)
GROUP BY carrier, service_level, eur_per_km, eur_per_kg HAVING count(*) >= 10
