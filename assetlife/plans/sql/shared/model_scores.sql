-- The scores of each model and split that has a valid pair.
WITH f1_scores AS (
    SELECT fleet, model_name, split, avg(f1) AS macro_f1 FROM class_tallies GROUP BY ALL
)
SELECT
    fleet, model_name, split,
    count(cost) AS scored,
    count(*) - count(cost) AS rejected,
    sum(cost)::BIGINT AS total_cost,
    avg(cost) AS mean_cost,
    avg((truth = prediction)::INT) FILTER (cost IS NOT NULL) AS accuracy,
    macro_f1
FROM submitted_pairs JOIN f1_scores USING (fleet, model_name, split)
GROUP BY ALL
