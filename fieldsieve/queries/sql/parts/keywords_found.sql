-- The label keywords in the described `fields`, with their weights in tenths.
WITH words AS (
    SELECT *, lower(keyword) AS needle, strlen(needle) = length(needle) AS is_ascii
    FROM (SELECT label_id, generate_subscripts(keywords, 1)::INT AS keyword_no,
              unnest(keywords) AS keyword
          FROM ${load_label_catalog})
)
SELECT id, label_id, keyword_no, keyword,
    CASE WHEN is_ascii THEN if(contains(needle, '_'), 13, 10)
        WHEN length(needle) >= 4 THEN 16 WHEN length(needle) = 3 THEN 13 ELSE 10 END AS tenths
FROM fields JOIN words ON if(is_ascii AND NOT contains(needle, '_'),
    list_contains(name_pieces, needle), contains(lower(metadata_text), needle))
