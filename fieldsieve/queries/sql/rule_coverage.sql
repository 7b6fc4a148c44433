WITH hits AS (
    SELECT m.*, coalesce(table_name, '') AS table_name, count(*) OVER (PARTITION BY field_id) AS peers,
        minimum_level = rule_floor AND count(*) OVER (PARTITION BY field_id, minimum_level) = 1 AS decides
    FROM ${match_risk_rules} m
    JOIN ${fold_rule_matches} USING (field_id) JOIN field_catalog USING (field_id)
)
SELECT line_no, r.rule_id, count(field_id) AS field_count, count(DISTINCT table_name) AS table_count,
    count(*) FILTER (match_rank = 1) AS first_count, count(*) FILTER (peers = 1) AS only_count,
    count(*) FILTER (decides) AS deciding_count
FROM ${load_risk_rules} r LEFT JOIN hits USING (line_no) GROUP BY ALL
