WITH records AS ${catalog_records}, matches AS ${matches}, added AS (
    SELECT id, list(rule_id ORDER BY rule_order) AS added_rules FROM matches WHERE NOT enabled GROUP BY id
)
SELECT field_id, was.rule_floor AS old_floor, becomes.rule_floor AS new_floor,
    was.tag_review OR was.rule_review AS old_review,
    becomes.tag_review OR becomes.rule_review AS new_review, added_rules
FROM ${folded} becomes JOIN added USING (id) JOIN ${fold_rule_matches} was ON field_id = id
WHERE old_floor IS DISTINCT FROM new_floor OR old_review <> new_review
