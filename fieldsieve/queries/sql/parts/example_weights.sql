-- The TF-IDF weights of `examples(id, label, feature_text)`.
WITH texts AS (FROM examples), counted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS example_count FROM ${terms}
), raw AS (
    SELECT *, ln((1 + (SELECT count(*) FROM examples)) / (1 + example_count)) + 1 AS idf FROM counted
)
SELECT raw.*, label,
    (1 + ln(term_count)) * idf / sqrt(sum(((1 + ln(term_count)) * idf) ** 2) OVER (PARTITION BY id))
        AS weight
FROM raw JOIN examples USING (id)
