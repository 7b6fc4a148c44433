-- The matches of `records` with all rules, disabled ones included.
WITH conditions AS (
    SELECT line_no, 'keyword:' AS kind, generate_subscripts(keywords, 1) AS place,
        unnest(keywords) AS spelling
    FROM ${all_rules}
    UNION ALL
    SELECT line_no, 'regex:', generate_subscripts(regex_features, 1), unnest(regex_features)
    FROM ${all_rules}
), hits AS (
    SELECT id, conditions.* FROM (SELECT id, unnest(haystacks) AS haystack FROM records)
    JOIN conditions ON contains(haystack, lower(spelling))
    UNION
    SELECT id, conditions.* FROM (SELECT id, unnest(matched_patterns) AS name FROM records)
    JOIN conditions ON kind = 'regex:' AND lower(name) = lower(spelling)
)
FROM (SELECT id, line_no, list(kind || spelling ORDER BY kind, place) AS matched_by
      FROM hits GROUP BY ALL)
JOIN ${all_rules} USING (line_no)
