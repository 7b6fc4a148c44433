SELECT field_id, label_id, classification_confidence, level, grading_confidence, requires_review,
    matched_rules, controls
FROM ${analyze_fields}
