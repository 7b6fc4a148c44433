WITH checked AS (
    SELECT matched_rules, regexp_extract_all(coalesce(rule_ids, ''), ${pipe_item}) AS cited
    FROM ${fold_rule_matches} JOIN ${latest_checks} USING (field_id)
), mentions AS (SELECT *, unnest(list_distinct(cited || matched_rules)) AS rule_id FROM checked),
counts AS (
    SELECT rule_id, coalesce(is_on, false) AS is_enabled,
        count(*) FILTER (list_contains(cited, rule_id)) AS cited_count,
        count(*) FILTER (list_contains(matched_rules, rule_id)) AS matched_count,
        count(*) FILTER (list_contains(list_intersect(cited, matched_rules), rule_id)) AS agreed_count
    FROM (SELECT DISTINCT rule_id, true AS is_on FROM ${load_risk_rules})
    FULL JOIN mentions USING (rule_id) GROUP BY ALL
)
SELECT *, agreed_count / greatest(matched_count, 1) AS precision,
    agreed_count / greatest(cited_count, 1) AS recall
FROM counts
