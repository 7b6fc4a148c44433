-- For each of `records`, the combined outcome of its `matches`.
WITH lists AS (
    SELECT id, max(valid_level) AS rule_floor, list(rule_id ORDER BY rule_order) AS ids,
        [flatten(list(risk_tags ORDER BY rule_order)), flatten(list(legal_basis ORDER BY rule_order)),
            flatten(list(controls ORDER BY rule_order))] AS items,
        first([output_category_level1, output_category_level2] ORDER BY output_category_level1 = '',
            if(output_category_level1 = '', -rule_order, rule_order)) AS categories,
        bool_or(review_required) AS demanded,
        string_agg('命中规则 ' || rule_id || '：' || explanation, '' ORDER BY rule_order) AS sentences
    FROM matches GROUP BY id
), distinct_lists AS (
    SELECT * REPLACE (
        [list_filter(xs, lambda x, i: list_position(xs, x) = i) FOR xs IN items] AS items)
    FROM lists
)
SELECT id, rule_floor, coalesce(ids, []) AS matched_rules, coalesce(items[1], []) AS risk_tags,
    coalesce(items[2], []) AS legal_basis, coalesce(items[3], []) AS rule_controls,
    coalesce(categories[1], '') AS rule_category_level1,
    coalesce(categories[2], '') AS rule_category_level2,
    list_has_any(risk_tags, ['important_data_candidate', 'core_data_candidate']) AS tag_review,
    coalesce(demanded, false) AS rule_review, coalesce(sentences, '') AS rule_sentences
FROM (SELECT id FROM records) LEFT JOIN distinct_lists USING (id)
