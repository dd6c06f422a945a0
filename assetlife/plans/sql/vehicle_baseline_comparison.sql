WITH baselines AS (
    SELECT
        model_name,
        sum(CASE WHEN truth > 0 THEN 100 + 100 * truth ELSE 0 END)::BIGINT AS baseline_cost,
        count(*) FILTER (truth = 0) AS safe,
        safe / count(*) AS baseline_accuracy,
        2 * safe / (safe + count(*)) / (1 + count(DISTINCT nullif(truth, 0))) AS baseline_macro_f1
    FROM submitted_pairs WHERE fleet = 'vehicle' AND cost IS NOT NULL
    GROUP BY model_name
)
SELECT
    model_name, total_cost, accuracy, macro_f1, baseline_cost, baseline_accuracy, baseline_macro_f1,
    baseline_cost - total_cost AS saving,
    (rank() OVER (ORDER BY saving DESC))::INT AS place
FROM model_scores JOIN baselines USING (model_name)
WHERE fleet = 'vehicle'
