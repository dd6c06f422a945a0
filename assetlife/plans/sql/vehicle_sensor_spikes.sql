WITH scores AS (
    SELECT *, abs(value - center) / spread AS score
    FROM sensor_values JOIN sensor_scales USING (feature)
)
SELECT vehicle_id, feature, count(*) AS spikes, max(score) AS max_score, min(seq) AS first_seq
FROM scores WHERE vehicle_id IS NOT NULL AND score > 10 GROUP BY ALL
