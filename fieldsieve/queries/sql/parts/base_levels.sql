-- The catalogue entry and base level for `labelled(id, label_id, matched_patterns)`.
WITH entries AS ${load_label_catalog}
SELECT id, e.category AS entry_category, e.controls AS entry_controls, is_personal_info,
    is_sensitive_personal_info, important_data_hint, e.label_id <> l.label_id AS used_fallback,
    list_has_any(matched_patterns, ['looks_like_secret', 'looks_like_id_number']) AS hint_floor,
    CASE WHEN is_sensitive_personal_info OR hint_floor OR default_level = 'L4' THEN 'L4'
        WHEN is_personal_info OR important_data_hint THEN 'L3'
        WHEN default_level = '' THEN 'L2' ELSE default_level END AS base_level
FROM (SELECT *, if(label_id IN (SELECT label_id FROM entries), label_id, 'unknown') AS entry_id
      FROM labelled) l
JOIN entries e ON e.label_id = entry_id
