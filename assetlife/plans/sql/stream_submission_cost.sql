SELECT
    model_name, split,
    count(cost) AS scored,
    count(*) - count(cost) AS rejected,
    coalesce(sum(cost), 0)::BIGINT AS total_cost,
    avg((truth = prediction)::INT) FILTER (cost IS NOT NULL) AS accuracy
FROM submitted_pairs WHERE fleet = 'drive'
GROUP BY ALL
