-- The model tokens for the columns of a profile.
list_filter([
    'sample_count_' || sample_count, length_bucket,
    if(fixed_length, 'sample_fixed_length', NULL),
    if(numeric_ratio >= 0.8, 'sample_mostly_numeric', NULL),
    if(contains_chinese_ratio >= 0.5, 'sample_contains_chinese', NULL),
    if(high_unique_ratio, 'sample_high_unique_ratio', NULL)
], lambda token: token IS NOT NULL) || flatten(list_transform(pattern_names, lambda name, i:
    repeat(['sample_regex_' || name],
        CASE WHEN pattern_ratios[i] >= 0.6 THEN 3 WHEN pattern_ratios[i] > 0 THEN 1 ELSE 0 END)))
