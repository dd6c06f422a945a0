-- Per model, split and class that occurs in a valid pair: its counts and its F1.
WITH sides AS (
    SELECT *, truth AS class, 1 AS is_truth FROM submitted_pairs
    UNION ALL
    SELECT *, prediction, 0 FROM submitted_pairs
)
SELECT
    fleet, model_name, split, class,
    sum(is_truth) AS support,
    sum(1 - is_truth) AS predicted,
    count(*) FILTER (is_truth = 1 AND truth = prediction) AS correct,
    2 * correct / (support + predicted) AS f1
FROM sides WHERE cost IS NOT NULL
GROUP BY fleet, model_name, split, class
