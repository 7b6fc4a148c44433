WITH winners AS (FROM ${winning_versions} WHERE change_id IS NOT NULL), regraded AS (
    WITH exported AS (SELECT field_id AS id, * FROM winners WHERE NOT is_dropped),
    fields AS (WITH records AS ${records} FROM ${described})
    SELECT id AS field_id, label_id, level, requires_review FROM ${analysed}
)
SELECT field_id, change_id,
    CASE WHEN is_dropped THEN 'dropped' WHEN was.level IS NULL THEN 'added' ELSE 'updated' END AS outcome,
    was.label_id AS old_label_id, was.level AS old_level, regraded.label_id AS new_label_id,
    regraded.level AS new_level, regraded.requires_review AS new_requires_review,
    coalesce(regraded.level < was.level, false) AS is_downgrade
FROM winners LEFT JOIN ${analyze_fields} was USING (field_id) LEFT JOIN regraded USING (field_id)
WHERE NOT (is_dropped AND was.level IS NULL)
