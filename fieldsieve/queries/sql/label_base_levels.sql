WITH labelled AS (SELECT id, fine_label AS label_id, hints AS matched_patterns FROM ${annotated_records})
SELECT id AS example_id, label_id AS label, entry_category AS category, used_fallback, hint_floor,
    base_level
FROM labelled JOIN ${base_levels} USING (id)
