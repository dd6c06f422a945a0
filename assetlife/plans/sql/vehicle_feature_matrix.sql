WITH samples AS (
    SELECT * FROM vehicles_by_split JOIN specifications USING (vehicle_id)
), numbers AS (
    SELECT
        split, vehicle_id, feature,
        coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature)) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^sensor_')))
), sensors AS (
    SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE vehicle_readouts)
), scales AS (
    SELECT
        feature,
        row_number() OVER (ORDER BY place) - 1 AS position,
        median(value) AS center,
        coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1) AS spread
    FROM numbers JOIN sensors USING (feature)
    WHERE split = 'train' AND value IS NOT NULL
    GROUP BY feature, place
), texts AS (
    SELECT split, vehicle_id, feature, category
    FROM samples UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS('^spec_')))
), categories AS (
    SELECT
        feature, category AS known,
        (SELECT count(*) FROM scales) + row_number() OVER (ORDER BY feature, category) - 1
            AS position,
        first_value(category) OVER (PARTITION BY feature ORDER BY count(*) DESC, category)
            AS commonest
    FROM texts WHERE split = 'train' AND category IS NOT NULL
    GROUP BY feature, category
)
SELECT split, vehicle_id, position::INT AS position, feature, (value - center) / spread AS value
FROM numbers JOIN scales USING (feature)
UNION ALL
SELECT split, vehicle_id, position::INT, feature, 1
FROM texts JOIN categories USING (feature)
WHERE coalesce(category, commonest) = known
