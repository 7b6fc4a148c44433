-- The counted words and word pairs of `texts(id, feature_text)`.
WITH split AS (SELECT id, regexp_extract_all(lower(feature_text), '[\pL\pN_]{2,}') AS words FROM texts)
SELECT id, term, count(*) AS term_count
FROM (SELECT id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
      FROM split)
GROUP BY ALL
