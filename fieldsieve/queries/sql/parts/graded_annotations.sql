-- The annotated fields, graded by their own labels.
WITH labelled AS (
    SELECT * REPLACE (matched_patterns || hints AS matched_patterns), fine_label AS label_id,
        label_confidence AS confidence
    FROM ${annotated_records}
)
FROM ${graded}
