-- The probability, in whole millionths, of each label of `model` for each of the described `fields`.
WITH texts AS (FROM fields), known AS (
    SELECT id, term, (1 + ln(term_count)) * idf AS raw
    FROM ${terms} JOIN (SELECT DISTINCT term, idf FROM model) USING (term)
), likelihoods AS (
    SELECT id, label, sum(raw * log_likelihood) / sqrt(sum(raw * raw)) AS evidence
    FROM known JOIN model USING (term) GROUP BY ALL
), scores AS (
    SELECT id, label, log_prior + coalesce(evidence, 0) AS score
    FROM (FROM (SELECT id FROM fields), (SELECT DISTINCT label, log_prior FROM model))
    LEFT JOIN likelihoods USING (id, label)
), odds AS (SELECT id, label, exp(score - max(score) OVER (PARTITION BY id)) AS odd FROM scores)
SELECT id, label, round_even(1e6 * odd / total, 0)::BIGINT AS millionths
FROM (SELECT *, sum(odd) OVER (PARTITION BY id) AS total FROM odds)
