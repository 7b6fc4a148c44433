WITH records AS ${catalog_records}
SELECT id AS field_id, table_tokens, column_tokens, name_pieces FROM ${tokenized}
