WITH records AS (
    SELECT doc_id AS id, ${formats_in_text} AS matched_patterns, [lower(text)] AS haystacks
    FROM documents
)
SELECT id AS doc_id, matched_patterns, rule_floor, matched_rules, risk_tags,
    tag_review OR rule_review AS requires_review
FROM records JOIN ${ruled} USING (id)
