-- Per sensor with a training value: median and interquartile range after filling with the median.
WITH filled AS (
    SELECT feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS value
    FROM sensor_values WHERE split = 'train'
)
SELECT
    feature,
    median(value) AS center,
    coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1) AS spread
FROM filled WHERE value IS NOT NULL GROUP BY ALL
