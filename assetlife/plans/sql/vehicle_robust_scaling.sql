WITH scaled AS (
    SELECT seq, split, feature, (coalesce(value, center) - center) / spread AS value
    FROM sensor_values LEFT JOIN sensor_scales USING (feature)
)
SELECT
    seq, split,
    max(value) FILTER (feature = 'sensor_171_0') AS sensor_171_0,
    max(value) FILTER (feature = 'sensor_666_0') AS sensor_666_0,
    max(value) FILTER (feature = 'sensor_427_0') AS sensor_427_0,
    max(value) FILTER (feature = 'sensor_837_0') AS sensor_837_0,
    max(value) FILTER (feature = 'sensor_167_0') AS sensor_167_0,
    max(value) FILTER (feature = 'sensor_167_1') AS sensor_167_1,
    max(value) FILTER (feature = 'sensor_167_2') AS sensor_167_2,
    max(value) FILTER (feature = 'sensor_167_3') AS sensor_167_3,
    max(value) FILTER (feature = 'sensor_167_4') AS sensor_167_4,
    max(value) FILTER (feature = 'sensor_167_5') AS sensor_167_5,
    max(value) FILTER (feature = 'sensor_167_6') AS sensor_167_6,
    max(value) FILTER (feature = 'sensor_167_7') AS sensor_167_7,
    max(value) FILTER (feature = 'sensor_167_8') AS sensor_167_8,
    max(value) FILTER (feature = 'sensor_167_9') AS sensor_167_9,
    max(value) FILTER (feature = 'sensor_520_0') AS sensor_520_0,
    max(value) FILTER (feature = 'sensor_903_0') AS sensor_903_0
FROM scaled GROUP BY seq, split
