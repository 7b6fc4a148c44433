WITH cells AS (
    SELECT *, sum(example_count) OVER (PARTITION BY expected_label) AS support,
        sum(example_count) OVER (PARTITION BY predicted_label) AS chosen
    FROM ${confusion_matrix}
), measures AS (
    SELECT *, example_count / greatest(chosen, 1) AS p, example_count / greatest(support, 1) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM cells WHERE expected_label = predicted_label
)
SELECT 'label' AS row_kind, expected_label AS label, p AS precision, r AS recall, f AS f1,
    support::BIGINT AS support
FROM measures
UNION ALL SELECT 'macro', '', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM measures
UNION ALL SELECT 'macro_present', '', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM measures WHERE support + chosen > 0
UNION ALL SELECT 'weighted', '', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT
FROM measures
UNION ALL SELECT 'accuracy', '', sum(example_count) / sum(support) AS a, a, a, sum(support)::BIGINT
FROM measures
