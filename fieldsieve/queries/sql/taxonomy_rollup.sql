WITH tree AS (
    FROM (SELECT line_no, trim(coalesce(COLUMNS('level'), ''), ${space}) FROM risk_taxonomy)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY category_level1, category_level2)
), placed AS (
    SELECT field_id, rule_floor, rule_category_level1 AS category_level1,
        rule_category_level2 AS category_level2
    FROM ${fold_rule_matches}
)
SELECT category_level1, category_level2, line_no IS NOT NULL AS in_taxonomy, default_level,
    count(field_id) AS field_count,
    count(field_id) FILTER (default_level IN ('L1', 'L2', 'L3', 'L4')
        AND coalesce(rule_floor, '') < default_level) AS below_default_count
FROM tree FULL JOIN placed USING (category_level1, category_level2) GROUP BY ALL
