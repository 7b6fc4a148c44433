WITH merged AS (
    SELECT field_id, reply_id, greatest(r.level, a.level) AS level,
        coalesce(a.level < r.level, false) AS downgraded,
        greatest(grading_confidence, a.confidence) AS grading_confidence,
        r.requires_review OR coalesce(a.requires_review, false) AS was_asked,
        r.controls || coalesce(a.controls, []) AS items, r.reason AS by_rule, a.reason AS advised,
        matched_rules, risk_tags
    FROM ${analyze_fields} r LEFT JOIN ${latest_advice} a USING (field_id)
)
SELECT field_id, reply_id, level, ${level_name} AS level_name, downgraded, grading_confidence,
    was_asked OR downgraded AS requires_review,
    if(reply_id IS NULL, items, list_filter(items, lambda x, i: x <> '' AND list_position(items, x) = i))
        AS controls,
    if(reply_id IS NULL, by_rule, concat('规则结论：', by_rule, 'LLM建议：', advised,
        if(downgraded, 'LLM建议低于规则库保底等级，最终按规则库保底。', ''))) AS reason,
    if(reply_id IS NULL, matched_rules,
        list_filter(matched_rules, lambda x, i: x <> '' AND list_position(matched_rules, x) = i))
        AS matched_rules,
    risk_tags, if(reply_id IS NULL, 'rule', 'rule+llm') AS grading_source
FROM merged
