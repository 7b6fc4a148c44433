-- `records` with the tokens that need no profile.
WITH cut AS (
    SELECT *,
        list_transform([table_name, column_name], lambda name: list_transform(
            regexp_extract_all(regexp_replace(name, '([a-z0-9])([A-Z])', '\1 \2', 'g'),
                '[A-Za-z0-9\x{4e00}-\x{9fff}]+'), lambda piece: lower(piece))) AS pieces,
        list_transform([table_comment, column_comment, business_context], lambda note:
            regexp_extract_all(note, '[\x{4e00}-\x{9fff}]+|[A-Za-z0-9_]+')) AS words,
        trim(regexp_replace(lower(data_type), '\(.*\)', '', 'g'), ${space}) AS base
    FROM records
), found AS (
    SELECT id, list(evidence ORDER BY pattern_no) AS evidence,
        flatten(list(repeat(['regex_' || pattern_name], weight) ORDER BY pattern_no)) AS tokens
    FROM (SELECT id, unnest(matched_patterns) AS pattern_name FROM records)
    JOIN ${formats} USING (pattern_name) GROUP BY id
)
SELECT cut.* EXCLUDE (pieces, words, base),
    if(table_name = '', [], ['table_' || x FOR x IN [lower(table_name)] || pieces[1]]) AS table_tokens,
    if(column_name = '', [], ['column_' || x FOR x IN [lower(column_name)] || pieces[2]])
        AS column_tokens,
    list_sort(list_distinct(flatten(pieces))) AS name_pieces,
    ['table_comment_' || lower(x) FOR x IN words[1]] AS table_comment_tokens,
    ['column_comment_' || lower(x) FOR x IN words[2]] AS column_comment_tokens,
    ['business_context_' || lower(x) FOR x IN words[3]] AS business_context_tokens,
    CASE WHEN base LIKE '%char%' THEN 'type_string' WHEN base LIKE '%text%' THEN 'type_text'
        WHEN base LIKE '%json%' THEN 'type_json' WHEN base LIKE '%int%' THEN 'type_integer'
        WHEN regexp_matches(base, 'decimal|number|numeric|float|double') THEN 'type_decimal'
        WHEN base LIKE '%date%' THEN 'type_date' WHEN base LIKE '%timestamp%' THEN 'type_datetime'
        WHEN base LIKE '%bool%' THEN 'type_boolean'
        WHEN regexp_matches(base, 'binary|blob') THEN 'type_binary' END AS type_family,
    if(trim(data_type, ${space}) = '', [],
        [x FOR x IN ['raw_type_' || base, type_family] IF x IS NOT NULL]) AS type_tokens,
    coalesce(found.evidence, []) AS pattern_evidence, coalesce(found.tokens, []) AS pattern_tokens
FROM cut LEFT JOIN found USING (id)
