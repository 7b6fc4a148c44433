WITH fields AS ${described_catalog}
SELECT id AS field_id, label_id, keyword_no, keyword, tenths / 10 AS weight FROM ${keywords_found}
