-- The three best labels per id of `scores(id, label, score, total)`.
SELECT id, list(label ORDER BY score DESC, label)[:3] AS candidate_labels,
    list(round_even(score * 1e4 / total, 0) / 1e4 ORDER BY score DESC, label)[:3]
        AS candidate_probabilities,
    candidate_labels[1] AS label_id, candidate_probabilities[1] AS confidence,
    10 * max(score) < 6 * max(total) AS need_review
FROM scores GROUP BY id
