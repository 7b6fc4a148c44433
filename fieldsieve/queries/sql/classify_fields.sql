WITH fields AS ${described_catalog}, model AS ${fine_model}
SELECT id AS field_id, label_id, category, confidence, candidate_labels, candidate_probabilities,
    need_review
FROM ${classified}
