SELECT field_id, reply_id, a.level AS advised_level, rule_floor, greatest(a.level, rule_floor) AS level,
    coalesce(a.level < rule_floor, false) AS downgraded,
    a.requires_review OR downgraded OR tag_review OR rule_review AS requires_review
FROM ${latest_advice} a JOIN ${fold_rule_matches} USING (field_id)
