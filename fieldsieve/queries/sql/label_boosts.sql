WITH fields AS ${described_catalog}
SELECT id AS field_id, label_id, by_keyword / 10 AS keyword_boost, by_format / 10 AS pattern_boost,
    (by_keyword + by_format) / 10 AS boost
FROM ${boosts}
