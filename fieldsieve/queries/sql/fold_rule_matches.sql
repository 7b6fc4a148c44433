WITH records AS ${catalog_records}
SELECT id AS field_id, * EXCLUDE (id, rule_sentences) FROM ${ruled}
