SELECT line_no, (row_number() OVER (ORDER BY rule_order))::INT AS rule_rank, rule_id, rule_name,
    priority, keywords, regex_features, output_category_level1, output_category_level2,
    minimum_level, risk_tags, legal_basis, explanation, controls, review_required
FROM ${all_rules} WHERE enabled
