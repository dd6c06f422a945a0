WITH candidates AS (
    SELECT fleet, model_name, matrix_name, truth AS true_class, prediction AS predicted_class
    FROM submitted_pairs JOIN (SELECT DISTINCT fleet, matrix_name FROM cost_matrices) USING (fleet)
)
SELECT
    fleet, model_name, matrix_name,
    count(cost) AS priced,
    count(*) - count(cost) AS unpriced,
    coalesce(sum(cost), 0)::BIGINT AS priced_cost,
    CASE WHEN unpriced = 0 THEN priced_cost END AS total_cost
FROM candidates LEFT JOIN cost_matrices USING (fleet, matrix_name, true_class, predicted_class)
GROUP BY fleet, model_name, matrix_name
