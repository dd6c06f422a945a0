WITH classes AS (
    SELECT
        *,
        coalesce(correct / nullif(predicted, 0), 0) AS precision,
        coalesce(correct / nullif(support, 0), 0) AS recall
    FROM class_tallies WHERE fleet = 'drive'
)
SELECT model_name, split, class::VARCHAR AS entry, precision, recall, f1, support::BIGINT AS support
FROM classes
UNION ALL
SELECT model_name, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name, split
UNION ALL
SELECT
    model_name, split, 'weighted avg',
    sum(precision * support) / sum(support),
    sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support),
    sum(support)::BIGINT
FROM classes GROUP BY model_name, split
UNION ALL
SELECT model_name, split, 'accuracy', accuracy, accuracy, accuracy, scored
FROM model_scores WHERE fleet = 'drive'
