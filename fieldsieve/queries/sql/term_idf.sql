WITH examples AS ${fine_examples}
SELECT DISTINCT term, example_count, idf FROM ${example_weights}
