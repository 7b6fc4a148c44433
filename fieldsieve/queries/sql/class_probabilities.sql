WITH fields AS ${described_catalog}, model AS ${fine_model}
SELECT id AS field_id, label, millionths / 1e6 AS probability FROM ${millionths}
