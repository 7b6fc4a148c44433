SELECT *, pair_rank <= 10 AS in_summary
FROM (
    SELECT expected_label, predicted_label, count(*) AS confusion_count,
        (row_number() OVER (ORDER BY count(*) DESC, expected_label, predicted_label))::INT AS pair_rank
    FROM ${backtest} WHERE NOT is_correct GROUP BY expected_label, predicted_label
)
