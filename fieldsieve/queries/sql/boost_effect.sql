SELECT expected_label, count(*) AS support,
    count(*) FILTER (plain_label = expected_label) AS plain_correct,
    count(*) FILTER (is_correct) AS boosted_correct,
    count(*) FILTER (plain_label <> predicted_label) AS changed_count,
    count(*) FILTER (is_correct AND plain_label <> expected_label) AS helped_count,
    count(*) FILTER (NOT is_correct AND plain_label = expected_label) AS harmed_count
FROM ${backtest} GROUP BY expected_label
