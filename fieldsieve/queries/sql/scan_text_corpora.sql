WITH texts AS (
    SELECT 'documents' AS corpus, coalesce(source, '') AS group_name, text FROM documents
    UNION ALL SELECT 'pages', '', html FROM pages
    UNION ALL SELECT 'conversations', coalesce(role, ''), text FROM conversations
)
SELECT corpus, group_name, pattern_name, count(*) AS text_count,
    count(*) FILTER (list_contains(found, pattern_name)) AS hit_count, hit_count / text_count AS hit_ratio
FROM (SELECT corpus, group_name, ${formats_in_text} AS found FROM texts), ${formats}
GROUP BY corpus, group_name, pattern_name
