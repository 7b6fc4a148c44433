-- `records` with their tokens, the profile of `cells(id, text)`, feature text and evidence.
SELECT *,
    table_tokens || column_tokens || table_comment_tokens || column_comment_tokens
        || business_context_tokens || type_tokens
        || [x FOR x IN ['nullable_' || nullable, 'primary_key_' || is_primary_key,
            'unique_' || is_unique] IF x IS NOT NULL]
        || ${tokens_of_profile} || pattern_tokens AS tokens,
    array_to_string(tokens, ' ') AS feature_text,
    list_sort(list_distinct(pattern_evidence || [
        nullif(table_name, '') || '表', nullif(column_comment, ''),
        if(is_primary_key, '主键字段', NULL), if(is_unique, '唯一字段', NULL),
        if(fixed_length, '样本固定长度', NULL), if(high_unique_ratio, '样本高唯一率', NULL),
        '平均长度约' || CASE WHEN sample_count = 0 THEN NULL
            WHEN total_length % sample_count = 0 THEN avg_length::BIGINT::VARCHAR
            ELSE avg_length::VARCHAR END
    ])) AS evidence_features
FROM ${tokenized} JOIN ${profiles} USING (id)
