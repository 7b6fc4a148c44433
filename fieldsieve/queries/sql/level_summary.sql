WITH counts AS (
    SELECT level, count(field_id) AS field_count, count(*) FILTER (requires_review) AS review_count
    FROM ${analyze_fields} FULL JOIN (SELECT unnest(['L1', 'L2', 'L3', 'L4']) AS level) USING (level)
    GROUP BY ALL
)
SELECT level, ${level_name} AS level_name, field_count, review_count,
    (sum(field_count) OVER ())::BIGINT AS total_fields,
    (sum(field_count) FILTER (level IN ('L3', 'L4')) OVER ())::BIGINT AS total_high,
    (sum(review_count) OVER ())::BIGINT AS total_review
FROM counts
