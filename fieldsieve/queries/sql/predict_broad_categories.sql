WITH fields AS ${described_catalog}, model AS ${coarse_model},
scores AS (SELECT id, label, millionths AS score, 1000000 AS total FROM ${millionths})
SELECT id AS field_id, column_name, label_id AS predicted_category, confidence, candidate_labels,
    candidate_probabilities, need_review, matched_patterns
FROM fields JOIN ${best_labels} USING (id)
