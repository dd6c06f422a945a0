WITH lines AS (
    SELECT
        upload_id, line_no,
        max(as_bigint) FILTER (name = 'vehicle_id') AS vehicle_id,
        max(text) FILTER (name = 'spec_0') AS spec_0,
        max(text) FILTER (name = 'spec_1') AS spec_1,
        max(text) FILTER (name = 'spec_2') AS spec_2,
        max(text) FILTER (name = 'spec_3') AS spec_3,
        max(text) FILTER (name = 'spec_4') AS spec_4
    FROM upload_cells WHERE fleet = 'vehicle' AND kind = 'specifications' AND NOT has_surplus
    GROUP BY upload_id, line_no
), delivered AS (
    SELECT * FROM lines WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY upload_id DESC, line_no DESC) = 1
)
SELECT
    vehicle_id,
    if(vehicle_id IN (SELECT vehicle_id FROM specifications), 'updated', 'inserted') AS action,
    upload_id, spec_0, spec_1, spec_2, spec_3, spec_4
FROM delivered
UNION ALL
SELECT vehicle_id, 'kept', NULL, spec_0, spec_1, spec_2, spec_3, spec_4
FROM specifications ANTI JOIN delivered USING (vehicle_id)
