WITH truths AS (
    SELECT 'vehicle' AS fleet, class_label AS truth, vehicle_id AS id FROM vehicle_labels
    UNION ALL
    SELECT 'drive', label, id FROM drive_labels
), options AS (
    SELECT
        fleet, prediction,
        count(id) AS cases,
        count(id) FILTER (truth = prediction) AS correct,
        coalesce(sum(cost) FILTER (id IS NOT NULL), 0)::BIGINT AS total_cost
    FROM fleet_costs LEFT JOIN truths USING (fleet, truth)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY fleet ORDER BY total_cost, prediction) = 1 AS cheapest
FROM options
