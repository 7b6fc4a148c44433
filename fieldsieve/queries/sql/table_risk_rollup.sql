SELECT table_name, max(level) AS table_level, count(*) AS field_count,
    count(*) FILTER (level IN ('L3', 'L4')) AS high_count,
    count(*) FILTER (requires_review) AS review_count,
    first(field_id ORDER BY level DESC, field_id) AS top_field_id,
    list_sort(list_distinct(flatten(list(risk_tags)))) AS risk_tags,
    list_sort(list_distinct(flatten(list(controls)))) AS controls
FROM ${analyze_fields} GROUP BY table_name
