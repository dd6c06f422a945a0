WITH exits AS (
    SELECT
        spec_0, length_of_study_time_step AS time_step,
        count(*) AS vehicles,
        count(*) FILTER (in_study_repair = 1) AS repairs
    FROM study_outcomes JOIN specifications USING (vehicle_id)
    WHERE length_of_study_time_step IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT *, (sum(vehicles) OVER (PARTITION BY spec_0 ORDER BY time_step DESC))::BIGINT AS at_risk
    FROM exits
)
SELECT
    spec_0, time_step, at_risk, repairs,
    product(1 - repairs / at_risk) OVER (PARTITION BY spec_0 ORDER BY time_step) AS survival
FROM risks WHERE repairs > 0
