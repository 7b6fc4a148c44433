WITH decisions AS (
    SELECT range::INT AS threshold_pct, is_correct, round(confidence * 1e4) < range * 100 AS in_review
    FROM ${backtest}, range(5, 100, 5)
)
SELECT threshold_pct, count(*) FILTER (in_review) AS review_count,
    count(*) FILTER (NOT in_review) AS accepted_count,
    count(*) FILTER (in_review AND NOT is_correct) AS errors_caught,
    count(*) FILTER (NOT in_review AND NOT is_correct) AS errors_passed,
    avg(is_correct::INT) FILTER (NOT in_review) AS accepted_accuracy
FROM decisions GROUP BY threshold_pct
