WITH examples AS ${fine_examples}
SELECT id AS example_id, term, term_count, weight FROM ${example_weights}
