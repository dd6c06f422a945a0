SELECT
    model_name, feature, category,
    count(*) AS cases,
    coalesce(sum(cost) FILTER (prediction < truth), 0)::BIGINT AS miss_cost,
    coalesce(sum(cost) FILTER (prediction > truth), 0)::BIGINT AS alarm_cost
FROM submitted_pairs JOIN spec_values ON id = vehicle_id
WHERE fleet = 'vehicle' AND cost IS NOT NULL
GROUP BY ALL
