-- The training categories of each attribute, with their place and the commonest of them.
SELECT
    feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS position,
    first_value(category) OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS commonest
FROM spec_values
WHERE split = 'train' AND category IS NOT NULL
GROUP BY feature, category
