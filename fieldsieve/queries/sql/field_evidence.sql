SELECT id AS field_id, evidence_features FROM ${described_catalog}
