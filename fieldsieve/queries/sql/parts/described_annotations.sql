-- The described records of the annotated fields.
WITH records AS ${annotated_records} FROM ${described}
