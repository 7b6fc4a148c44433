-- The Naive Bayes model of `examples`, with a row for every label and every term.
WITH weights AS ${example_weights},
vocabulary AS (SELECT DISTINCT term, idf FROM weights),
classes AS (
    SELECT label, count(*) AS example_count, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM examples GROUP BY label
), sums AS (SELECT label, term, sum(weight) AS s FROM weights GROUP BY ALL)
SELECT label, term, idf, example_count, log_prior, coalesce(s, 0) AS weight_sum,
    ln((weight_sum + 0.05) / sum(weight_sum + 0.05) OVER (PARTITION BY label)) AS log_likelihood
FROM (FROM classes, vocabulary) LEFT JOIN sums USING (label, term)
