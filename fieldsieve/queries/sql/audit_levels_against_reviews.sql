WITH checked AS (
    SELECT regexp_extract(upper(trim(suggested_level, ${space})), '^L[1-4]$') AS suggested, level,
        lower(trim(need_manual_review, ${space})) IN ('true', '1', 'yes', 'y', '是')
            AND NOT requires_review AS was_missed
    FROM ${analyze_fields} JOIN ${latest_checks} USING (field_id)
)
SELECT coalesce(nullif(suggested, ''), 'invalid') AS suggested_level, level AS computed_level,
    CASE WHEN coalesce(suggested, '') = '' THEN 'unrated' WHEN level < suggested THEN 'under'
        WHEN level > suggested THEN 'over' ELSE 'agree' END AS verdict,
    count(*) AS field_count, count(*) FILTER (was_missed) AS missed_review_count
FROM checked GROUP BY ALL
