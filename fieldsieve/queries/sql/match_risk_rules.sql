WITH records AS ${catalog_records}
SELECT id AS field_id, line_no, rule_id,
    (row_number() OVER (PARTITION BY id ORDER BY rule_order))::INT AS match_rank, minimum_level,
    matched_by
FROM ${matches} WHERE enabled
