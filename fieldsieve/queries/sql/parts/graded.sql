-- `labelled` records, which have a `label_id` and a `confidence`, with their grades.
WITH records AS (FROM labelled), decided AS (
    SELECT *, entry_controls || rule_controls AS all_controls,
        if(base_level IN ('L1', 'L2', 'L3', 'L4'), greatest(base_level, rule_floor),
            coalesce(rule_floor, base_level)) AS level,
        confidence < 0.55 OR label_id = 'unknown' OR tag_review OR rule_review AS requires_review
    FROM labelled JOIN ${base_levels} USING (id) JOIN ${ruled} USING (id)
)
SELECT *, ${level_name} AS level_name,
    round(if(requires_review, least(confidence, 0.5), confidence), 4) AS grading_confidence,
    if(matched_rules = [], entry_controls,
        list_filter(all_controls, lambda x, i: list_position(all_controls, x) = i)) AS controls,
    concat('字段被识别为“', entry_category, '”。',
        CASE WHEN is_sensitive_personal_info
            THEN '该类别通常属于敏感个人信息，泄露后可能造成较高个人权益风险。'
            WHEN is_personal_info THEN '该类别通常属于个人信息，需要采取访问控制和脱敏等保护措施。' END,
        if(important_data_hint, '该类别可能涉及企业经营敏感信息或重要数据线索，建议结合业务范围复核。', ''),
        if(hint_floor, '字段命中了高敏感模式特征。', ''), rule_sentences,
        if(tag_review, '命中重要数据或核心数据候选标记，需要人工复核。', ''),
        if(requires_review, '模型置信度偏低或类别不明确，需要人工复核。', '')) AS reason
FROM decided
