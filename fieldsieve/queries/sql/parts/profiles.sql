-- The profile of each id in `cells(id, text)`.
WITH measured AS (
    SELECT id, text, ${formats_in_text} AS found FROM (SELECT id, nullif(text, '') AS text FROM cells)
), totals AS (
    SELECT id, count(text) AS sample_count, greatest(count(text), 1) AS n,
        coalesce(sum(length(text)), 0) AS total_length,
        coalesce(min(length(text)), 0)::INT AS min_length,
        coalesce(max(length(text)), 0)::INT AS max_length,
        count(*) FILTER (regexp_full_match(text, '\p{Nd}+')) AS numbers,
        count(*) FILTER (regexp_matches(text, '[\x{4e00}-\x{9fff}]')) AS chinese,
        count(DISTINCT text) AS different
    FROM measured GROUP BY id
), hits AS (
    SELECT id, list(pattern_name ORDER BY pattern_no) AS names, list(hits ORDER BY pattern_no) AS counts
    FROM (SELECT id, pattern_name, count(*) AS hits
          FROM (SELECT id, unnest(found) AS pattern_name FROM measured) GROUP BY ALL)
    JOIN ${formats} USING (pattern_name) GROUP BY id
)
SELECT id, total_length, sample_count, round_even(total_length * 100 / n, 0) / 100 AS avg_length,
    min_length, max_length, sample_count > 0 AND min_length = max_length AS fixed_length,
    CASE WHEN avg_length = 0 THEN 'len_empty' WHEN avg_length <= 4 THEN 'len_short'
        WHEN avg_length <= 12 THEN 'len_medium' WHEN avg_length <= 32 THEN 'len_long'
        ELSE 'len_very_long' END AS length_bucket,
    round_even(numbers * 1e4 / n, 0) / 1e4 AS numeric_ratio,
    round_even(chinese * 1e4 / n, 0) / 1e4 AS contains_chinese_ratio,
    round_even(different * 1e4 / n, 0) / 1e4 AS unique_ratio,
    unique_ratio >= 0.8 AND sample_count >= 3 AS high_unique_ratio,
    coalesce(names, []) AS pattern_names,
    list_transform(coalesce(counts, []), lambda k: round_even(k * 1e4 / n, 0) / 1e4) AS pattern_ratios
FROM totals LEFT JOIN hits USING (id)
