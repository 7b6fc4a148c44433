-- The `exported` rows, which carry no samples, analysed from their `cells(id, text)`.
WITH scans AS (
    SELECT id, list(lower(text)) AS texts, flatten(list(${formats_in_text})) AS found
    FROM (SELECT DISTINCT id, text FROM cells) GROUP BY id
), in_order AS (
    SELECT list(pattern_name ORDER BY pattern_no) AS names FROM ${formats} WHERE pattern_name <> 'amount'
), fields AS (
    WITH records AS (
        SELECT bare.* REPLACE (
            [x FOR x IN names IF list_contains(matched_patterns || list_distinct(found), x)]
                AS matched_patterns,
            haystacks || texts AS haystacks)
        FROM ${records} bare JOIN scans USING (id), in_order
    )
    FROM ${featured}
)
SELECT id, table_name, column_name, data_type, sample_count, matched_patterns, label_id,
    confidence AS classification_confidence, level, requires_review, matched_rules
FROM ${analysed}
