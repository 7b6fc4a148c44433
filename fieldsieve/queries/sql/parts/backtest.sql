-- The newer examples, classified by a model of the older ones.
WITH annotated AS ${fine_examples},
model AS (WITH examples AS (FROM annotated WHERE is_older) FROM ${dense_model}),
fields AS (SELECT * EXCLUDE (label) FROM annotated WHERE NOT is_older)
SELECT *, fine_label AS expected_label, label_id AS predicted_label, fine_label = label_id AS is_correct
FROM ${classified}
