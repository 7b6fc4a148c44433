SELECT id AS field_id, table_name, table_comment, column_name, column_comment, data_type,
    sample_value, business_context, samples, nullable, is_primary_key, is_unique
FROM ${catalog_records}
