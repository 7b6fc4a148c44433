SELECT id AS example_id, level, reason FROM ${graded_annotations}
