-- The last spot check of each field.
FROM field_reviews
QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY reviewed_at DESC, review_id DESC) = 1
