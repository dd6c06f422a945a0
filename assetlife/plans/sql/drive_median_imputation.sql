SELECT
    seq, split,
    CASE WHEN count(COLUMNS('^(capacity|smart)_.*')) FILTER (split = 'train') OVER () > 0 THEN
        coalesce(
            COLUMNS('^(capacity|smart)_.*')::DOUBLE,
            median(COLUMNS('^(capacity|smart)_.*')::DOUBLE) FILTER (split = 'train') OVER ()
        )
    END AS "\0"
FROM drive_rows
