WITH records AS ${catalog_records}
SELECT id AS field_id, table_comment_tokens, column_comment_tokens, business_context_tokens
FROM ${tokenized}
