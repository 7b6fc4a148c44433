WITH used AS (
    SELECT DISTINCT trim(label_id, ${space}) AS label FROM labeled_fields WHERE label <> ''
), pairs AS (SELECT e.label AS expected_label, p.label AS predicted_label FROM used e, used p)
SELECT expected_label, predicted_label, count(id) AS example_count
FROM pairs LEFT JOIN ${backtest} USING (expected_label, predicted_label) GROUP BY ALL
