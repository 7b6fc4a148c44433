WITH listed AS (
    SELECT DISTINCT line_no, lower(unnest(keywords)) AS keyword, rule_id FROM ${load_risk_rules}
), hits AS (
    SELECT id, keyword, metadata_text, haystacks[1] AS haystack
    FROM ${catalog_records} JOIN (SELECT DISTINCT keyword FROM listed) ON contains(haystacks[1], keyword)
)
SELECT line_no, keyword, rule_id, count(id) AS hit_count,
    count(id) FILTER (strlen(keyword) = length(keyword) AND NOT regexp_matches(
        haystack, '(^|[^a-z])' || regexp_escape(keyword) || '([^a-z]|$)')) AS embedded_count,
    count(id) FILTER (NOT contains(lower(metadata_text), keyword)) AS sample_only_count
FROM listed LEFT JOIN hits USING (keyword) GROUP BY ALL
