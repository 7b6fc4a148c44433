SELECT label, example_count, log_prior, count(*) FILTER (weight_sum > 0) AS term_count,
    sum(weight_sum) AS weight_total, ln(0.05 / sum(weight_sum + 0.05)) AS unseen_log_likelihood,
    count(*) AS vocabulary_size, 0.6::DOUBLE AS review_threshold, 3 AS top_k
FROM ${coarse_model} GROUP BY label, example_count, log_prior
