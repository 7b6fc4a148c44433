-- The annotated fields that have a fine label.
SELECT *, fine_label AS label FROM ${described_annotations} WHERE fine_label <> ''
