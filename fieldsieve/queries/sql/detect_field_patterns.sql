WITH records AS ${catalog_records}
SELECT id AS field_id, metadata_text, matched_patterns, pattern_evidence, pattern_tokens
FROM ${tokenized}
