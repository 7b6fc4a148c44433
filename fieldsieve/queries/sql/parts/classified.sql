-- The described `fields`, classified by `model` and boosts.
WITH scores AS (
    SELECT *, sum(score) OVER (PARTITION BY id) AS total
    FROM (SELECT p.*, millionths + 100000 * coalesce(by_keyword + by_format, 0) AS score
          FROM ${millionths} p LEFT JOIN ${boosts} b ON b.id = p.id AND b.label_id = p.label)
), plain AS (
    SELECT id, first(label ORDER BY millionths DESC, label) AS plain_label FROM scores GROUP BY id
)
SELECT fields.*, best.* EXCLUDE (id), plain_label, coalesce(category, label_id) AS category,
    array_to_string(list_transform(candidate_labels,
        lambda name, i: printf('%s:%.4f', name, candidate_probabilities[i])), ' | ') AS top_candidates
FROM fields JOIN ${best_labels} best USING (id) JOIN plain USING (id)
LEFT JOIN ${load_label_catalog} USING (label_id)
