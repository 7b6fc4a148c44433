-- The records of the annotated fields, with their annotations.
WITH exported AS (SELECT example_id AS id, * FROM labeled_fields)
SELECT r.*, trim(coalesce(label_id, ''), ${space}) AS fine_label,
    trim(coalesce(broad_label, ''), ${space}) AS coarse_label,
    regexp_extract_all(coalesce(pattern_hints, ''), ${pipe_item}) AS hints,
    if(isnan(label_confidence), 0, coalesce(label_confidence, 0)) AS label_confidence,
    epoch_us(labeled_at) < epoch_us(TIMESTAMP '2025-03-01') AS is_older
FROM ${records} r JOIN exported USING (id)
