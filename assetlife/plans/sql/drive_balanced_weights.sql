SELECT
    seq, serial_number, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
        AS weight
FROM horizon_samples
