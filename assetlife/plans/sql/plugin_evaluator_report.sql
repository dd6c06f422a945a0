WITH class_scores AS (
    SELECT fleet, model_name, class, 2 * sum(correct) / sum(support + predicted) AS f1
    FROM class_tallies GROUP BY ALL
), totals AS (
    SELECT
        fleet, model_name,
        nullif(count(cost), 0)::DOUBLE AS scored,
        nullif(count(*) - count(cost), 0)::DOUBLE AS invalid_pairs,
        sum(cost)::DOUBLE AS total_cost,
        avg(cost) AS mean_cost,
        avg((truth = prediction)::INT) FILTER (cost IS NOT NULL) AS accuracy
    FROM submitted_pairs GROUP BY ALL
)
SELECT *
FROM totals UNPIVOT (value FOR metric IN (scored, invalid_pairs, total_cost, mean_cost, accuracy))
UNION ALL
SELECT fleet, model_name, 'macro_f1', avg(f1) FROM class_scores GROUP BY fleet, model_name
