WITH texts AS ${described_catalog}
SELECT id AS field_id, term, term_count FROM ${terms}
