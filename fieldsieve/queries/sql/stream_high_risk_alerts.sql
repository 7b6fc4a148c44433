WITH exported AS (SELECT DISTINCT change_id AS id, * FROM field_changes WHERE NOT is_dropped),
records AS ${records}
SELECT change_id, field_id, make_timestamp(epoch_us(changed_at)) AS changed_at, rule_floor,
    tag_review OR rule_review AS requires_review, matched_rules
FROM exported JOIN ${ruled} USING (id) WHERE rule_floor = 'L4' OR requires_review
