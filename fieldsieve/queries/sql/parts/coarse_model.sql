-- The model of the coarse labels.
WITH examples AS (
    SELECT *, coarse_label AS label FROM ${described_annotations} WHERE coarse_label <> ''
)
FROM ${dense_model}
