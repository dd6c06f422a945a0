SELECT
    feature, days_to_failure,
    count(*) AS observed,
    avg(value) AS mean,
    median(value) AS median,
    avg((value <> 0)::INT) AS nonzero_share
FROM horizon_samples UNPIVOT (value FOR feature IN (COLUMNS('^smart_')))
GROUP BY ALL
