WITH lines AS (
    SELECT
        kind, split,
        max(as_bigint) FILTER (name = 'id') AS id,
        max(text) FILTER (name = 'serial_number') AS serial_number,
        max(as_int) FILTER (name = 'label') AS label
    FROM upload_cells WHERE fleet = 'drive' AND NOT has_surplus
    GROUP BY upload_id, line_no, kind, split
)
SELECT DISTINCT split, id, bridge.serial_number, supplied.label
FROM lines AS bridge JOIN lines AS supplied USING (split, id)
WHERE bridge.kind = 'ids' AND bridge.serial_number IS NOT NULL
    AND supplied.kind = 'labels' AND supplied.label IS NOT NULL
