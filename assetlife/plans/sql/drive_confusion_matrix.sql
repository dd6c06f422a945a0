WITH cells AS (
    SELECT fleet, model_name, split, down.class AS truth, across.class AS prediction
    FROM class_tallies AS down JOIN class_tallies AS across USING (fleet, model_name, split)
    WHERE fleet = 'drive'
)
SELECT
    model_name, split, truth AS true_class, prediction AS predicted_class,
    count(cost) AS cases,
    coalesce(sum(cost), 0)::BIGINT AS cost
FROM cells LEFT JOIN submitted_pairs USING (fleet, model_name, split, truth, prediction)
GROUP BY ALL
