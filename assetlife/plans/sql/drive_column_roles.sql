WITH counts AS (
    SELECT
        column_name, position, data_type,
        coalesce(sum(observed) FILTER (split = 'train'), 0)::BIGINT AS train_values,
        coalesce(sum(observed) FILTER (split <> 'train'), 0)::BIGINT AS other_values
    FROM readout_columns LEFT JOIN column_counts USING (fleet, column_name, position, data_type)
    WHERE fleet = 'drive' GROUP BY ALL
), roles AS (
    SELECT
        *,
        CASE
            WHEN column_name IN ('seq', 'split', 'date', 'serial_number') THEN 'key'
            WHEN column_name = 'failure' THEN 'outcome'
            WHEN train_values = 0 THEN 'empty'
            WHEN data_type = 'string' THEN 'categorical'
            ELSE 'numeric'
        END AS role,
        role NOT IN ('key', 'outcome') AND data_type IN ('bigint', 'int', 'double') AS is_number
    FROM counts
)
SELECT
    column_name, position, role,
    is_number AND row_number() OVER (PARTITION BY is_number ORDER BY position) <= 5 AS gets_trends,
    train_values, other_values
FROM roles
