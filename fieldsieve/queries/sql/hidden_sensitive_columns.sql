SELECT field_id, pattern_name, matched_patterns IS NOT NULL AS is_listed, hit_count, value_count,
    hit_ratio, hit_ratio >= 0.6 AS is_dominant, rule_floor
FROM ${scan_value_patterns}
LEFT JOIN ${detect_field_patterns} USING (field_id) LEFT JOIN ${fold_rule_matches} USING (field_id)
WHERE pattern_name IN
        ('mobile_phone', 'email', 'id_number', 'bank_card', 'social_credit_code', 'secret_token')
    AND NOT list_contains(coalesce(matched_patterns, []), pattern_name)
