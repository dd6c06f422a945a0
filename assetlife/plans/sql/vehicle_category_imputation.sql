WITH fills AS (
    SELECT DISTINCT feature, commonest FROM spec_categories
), filled AS (
    SELECT *, CASE WHEN commonest IS NOT NULL THEN coalesce(category, commonest) END AS value
    FROM spec_values LEFT JOIN fills USING (feature)
)
SELECT
    vehicle_id, split,
    max(value) FILTER (feature = 'spec_0') AS spec_0,
    max(value) FILTER (feature = 'spec_1') AS spec_1,
    max(value) FILTER (feature = 'spec_2') AS spec_2,
    max(value) FILTER (feature = 'spec_3') AS spec_3,
    max(value) FILTER (feature = 'spec_4') AS spec_4
FROM filled GROUP BY vehicle_id, split
