SELECT id AS field_id, feature_text, len(tokens)::INT AS token_count FROM ${described_catalog}
