WITH present AS (
    SELECT feature, value, count(*) OVER (PARTITION BY feature, value) AS copies
    FROM sensor_values WHERE split = 'train' AND value IS NOT NULL
)
SELECT
    feature,
    count(*) AS observed,
    median(value) AS median,
    avg(value) AS mean,
    first(value ORDER BY copies DESC, value) AS most_frequent
FROM present GROUP BY feature
