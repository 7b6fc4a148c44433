SELECT label, term, weight_sum, log_likelihood, log_prior FROM ${fine_model} WHERE weight_sum > 0
