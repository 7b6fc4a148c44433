WITH categories AS (SELECT map(list(label_id), list(category)) AS names FROM ${load_label_catalog})
SELECT id AS example_id, table_name, column_name, expected_label,
    coalesce(names[expected_label], names['unknown']) AS expected_category, predicted_label,
    coalesce(names[predicted_label], names['unknown']) AS predicted_category, confidence, is_correct,
    need_review, top_candidates, matched_patterns
FROM ${backtest}, categories
