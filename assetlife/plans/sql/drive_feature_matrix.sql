WITH encoded AS (
    SELECT seq, split, model, capacity_bytes::DOUBLE AS capacity_bytes, COLUMNS('^smart_')
    FROM drive_rows
    WHERE seq IN (SELECT seq FROM horizon_samples UNION ALL SELECT seq FROM held_out_drives)
), numbers AS (
    SELECT seq, split, feature, value
    FROM encoded UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(capacity|smart)_')))
), features AS (
    SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE drive_readouts)
), medians AS (
    SELECT feature, row_number() OVER (ORDER BY place) - 1 AS position, median(value) AS fill
    FROM numbers JOIN features USING (feature)
    WHERE split = 'train' AND value IS NOT NULL
    GROUP BY feature, place
), models AS (
    SELECT
        model AS known,
        (SELECT count(*) FROM medians) + row_number() OVER (ORDER BY model) - 1 AS position,
        first_value(model) OVER (ORDER BY count(*) DESC, model) AS commonest
    FROM encoded WHERE split = 'train' AND model IS NOT NULL
    GROUP BY model
)
SELECT seq, position::INT AS position, split, feature, coalesce(value, fill) AS value
FROM numbers JOIN medians USING (feature)
UNION ALL
SELECT seq, position::INT, split, 'model', 1
FROM encoded JOIN models ON coalesce(model, commonest) = known
