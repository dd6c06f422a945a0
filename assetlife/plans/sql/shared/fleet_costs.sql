-- The cost matrices of the two fleets, one row per cell.
SELECT
    'vehicle' AS fleet,
    (cell // 5)::INT AS truth,
    (cell % 5)::INT AS prediction,
    CASE
        WHEN prediction > truth THEN 10 + 10 * (prediction - truth)
        WHEN prediction < truth THEN 100 + 100 * (truth - prediction)
        ELSE 0
    END AS cost
FROM range(25) AS cells(cell)
UNION ALL
SELECT 'drive', (cell // 3)::INT, (cell % 3)::INT, [0, 1, 3, 4, 0, 2, 15, 5, 0][cell + 1]
FROM range(9) AS cells(cell)
