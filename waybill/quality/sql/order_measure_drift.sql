-- uses: layers
WITH measured AS (
    SELECT *, min(week_start) OVER (PARTITION BY field_name) AS first_week
    FROM (
        SELECT date_trunc('week', ingest_date)::DATE AS week_start,
            unnest(['total_weight_kg', 'num_packages', 'declared_value_eur']) AS field_name,
            unnest([total_weight_kg, num_packages, declared_value_eur]) AS value
        FROM processed_orders
    ) WHERE value IS NOT NULL
),
baselines AS (
    SELECT field_name, list_distinct(
        list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])) AS cuts
    FROM (
        SELECT field_name, list(value ORDER BY value) AS sorted
        FROM measured WHERE week_start = first_week GROUP BY ALL
    )
),
shares AS (
    SELECT field_name, week_start, first_week, bin, (len(cuts) + 1)::INTEGER AS bins,
        count(*) AS value_count,
        (count(*) FILTER (len(list_filter(cuts, lambda cut: cut < value)) = bin) + 0.5)
            / (value_count + 0.5 * bins) AS share
    FROM measured JOIN (SELECT *, unnest(range(len(cuts) + 1)) AS bin FROM baselines)
        USING (field_name)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT p.field_name, p.week_start, p.value_count, p.bins,
    sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p JOIN shares q
    ON q.field_name = p.field_name AND q.bin = p.bin AND q.week_start = p.first_week
WHERE p.week_start > p.first_week GROUP BY ALL
