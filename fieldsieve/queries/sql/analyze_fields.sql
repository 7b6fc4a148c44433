SELECT id AS field_id, table_name, column_name, label_id, category,
    confidence AS classification_confidence, need_review, level, level_name, grading_confidence,
    requires_review, controls, matched_rules, risk_tags, legal_basis, rule_category_level1,
    rule_category_level2, reason, 'rule' AS grading_source
FROM ${analysed_catalog}
