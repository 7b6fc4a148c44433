SELECT id AS example_id, level, level_name, requires_review, grading_confidence, controls,
    matched_rules, risk_tags
FROM ${graded_annotations}
