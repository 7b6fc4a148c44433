SELECT label,
    (row_number() OVER (PARTITION BY label ORDER BY round(weight_sum, 6) DESC, term))::INT AS term_rank,
    term, weight_sum, log_likelihood, weight_sum / sum(weight_sum) OVER (PARTITION BY term) AS label_share
FROM ${train_field_classifier} QUALIFY term_rank <= 20
