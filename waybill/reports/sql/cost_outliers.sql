-- uses: layers
WITH costs AS (
    SELECT shipment_id, route_id,
        CASE WHEN total_weight_kg <= 10 THEN 'light' WHEN total_weight_kg <= 100 THEN 'medium'
             ELSE 'heavy' END AS weight_band,
        cost_eur, median(cost_eur) OVER (PARTITION BY route_id, weight_band) AS median_cost_eur
    FROM current_facts
),
usual AS (
    SELECT route_id, weight_band, median(abs(cost_eur - median_cost_eur)) AS spread
    FROM costs GROUP BY ALL HAVING count(*) >= 5 AND spread >= 0.001
)
SELECT costs.*, 0.6745 * (cost_eur - median_cost_eur) / spread AS score
FROM costs JOIN usual USING (route_id, weight_band) WHERE abs(score) > 3.5
