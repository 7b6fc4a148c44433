WITH annotated AS ${annotated_records}
SELECT fine_label AS label, count(*) AS example_count, label <> '' AS is_usable,
    is_usable AND example_count >= 2 AS can_stratify,
    label IN (SELECT label_id FROM ${load_label_catalog}) AS in_catalog,
    count(*) FILTER (EXISTS (
        FROM annotated other
        WHERE other.table_name = own.table_name AND other.column_name = own.column_name
            AND other.column_comment = own.column_comment
            AND other.fine_label NOT IN ('', own.fine_label))) AS conflict_count
FROM annotated own GROUP BY fine_label
