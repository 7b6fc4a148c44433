WITH opinions AS (
    SELECT *, status = 'ok' AND rule_floor IS NOT NULL AND row_number() OVER (
        PARTITION BY advisor, field_id, status ORDER BY received_at DESC, reply_id DESC) = 1 AS counts
    FROM ${parsed_replies} LEFT JOIN ${fold_rule_matches} USING (field_id)
)
SELECT advisor, count(*) AS reply_count, count(*) FILTER (status <> 'ok') AS rejected_count,
    count(*) FILTER (counts) AS compared_count,
    count(*) FILTER (counts AND level < rule_floor) AS below_count,
    count(*) FILTER (counts AND level = rule_floor) AS equal_count,
    count(*) FILTER (counts AND level > rule_floor) AS above_count,
    below_count / nullif(compared_count, 0) AS below_ratio
FROM opinions GROUP BY advisor
