SELECT id AS field_id, table_name, column_name, column_comment, label_id, category,
    confidence AS classification_confidence, rule_category_level1, rule_category_level2, level,
    level_name, requires_review, array_to_string(risk_tags, ' | ') AS risk_tags,
    array_to_string(matched_rules, ' | ') AS matched_rules,
    array_to_string(legal_basis, ' | ') AS legal_basis, array_to_string(controls, ' | ') AS controls,
    reason,
    list_where(['low_confidence', 'unknown_label', 'candidate_tag', 'rule_demands'],
        [confidence < 0.55, label_id = 'unknown', tag_review, rule_review]) AS review_causes
FROM ${analysed_catalog} WHERE requires_review
