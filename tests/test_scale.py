"""Tests for result consistency on large or skewed data and for expected physical plans."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fieldsieve.operators import profiling, rules, sampling, scanning
from fieldsieve.operators.bayes import fit
from fieldsieve.operators.classification import predict_labels
from fieldsieve.operators.scale import (
    latest_per_key,
    join_lookup,
    add_optimizer_barrier,
    get_rows_at_ranks,
)
from fieldsieve.operators.splitting import stratified_split
from fieldsieve.plans.analysis import analyze_catalog
from fieldsieve.queries import classifying, features, grading, streams
from fieldsieve.queries import scanning as scan_queries
from fieldsieve.queries.dataset import Dataset
from fieldsieve.session import get_shared_dir
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.sheets import RuleSet
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    make_records,
    collect_rows,
    make_sheet,
)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [0, 500, 1 << 20])
def test_join_lookup_matches_plain_join_at_any_broadcast_limit(
    spark, limit_broadcasts, limit, how
):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN -1 ELSE id END")
    skewed_df = spark.range(3000).withColumn("key", join_key)
    lookup_df = spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    limit_broadcasts(limit)
    expected = collect_rows(skewed_df.join(lookup_df, "key", how))
    assert_same_rows(
        collect_rows(join_lookup(skewed_df, lookup_df, "key", how)), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        classifying.train_field_classifier,
        classifying.classify_fields,
        grading.grade_reasons,
        features.segment_chinese_comments,
        scan_queries.locate_sensitive_cells,
        streams.stream_latest_advice,
    ],
)
def test_results_are_unchanged_above_broadcast_limit(
    spark, data_root, limit_broadcasts, query
):
    dataset_dir = str(data_root / "sf0.001")
    broadcast_rows = collect_rows(query(spark, dataset_dir))
    limit_broadcasts(3000)
    assert_same_rows(collect_rows(query(spark, dataset_dir)), broadcast_rows)


def test_large_rule_set_uses_join_and_matches_brute_force(spark):
    rule_rows = [
        {
            "rule_id": f"R{n}",
            "priority": str(n % 7),
            "keywords": f"<{n % 5000}>",
            "minimum_level": f"L{n % 5}",
            "controls": f"control {n % 3}",
        }
        for n in range(12_000)
    ]
    comments = ["<0>", "<4999> and <17>", "nothing", "<0>"]
    records = make_records(
        spark, *({"column_comment": comment} for comment in comments)
    )
    result_df = rules.apply_rules(
        records, RuleSet.read(spark, make_sheet(spark, *rule_rows))
    )
    assert "Join" in get_physical_plan(result_df)
    for field_id, row in collect_by_key(result_df).items():
        matches = [
            rule for rule in rule_rows if rule["keywords"] in comments[field_id - 1]
        ]
        matches.sort(key=lambda rule: -int(rule["priority"]))
        levels = {rule["minimum_level"] for rule in matches} - {"L0"}
        assert row["matched_rules"] == [rule["rule_id"] for rule in matches]
        assert row["rule_floor"] == max(levels, default=None)
        assert row["rule_controls"] == list(
            dict.fromkeys(rule["controls"] for rule in matches)
        )


def test_split_fit_and_predict_handle_high_label_cardinality(spark):
    label = F.concat(F.lit("label"), (F.col("id") % 3000).cast("string"))
    columns = {"example_id": F.col("id"), "label": label, "feature_text": label}
    split = stratified_split(spark.range(9000).withColumns(columns), test_size=3000)
    predictions = predict_labels(split.side("test"), fit(split.side("train"))).collect()
    assert sorted(predictions) == sorted((f"label{n}",) * 2 for n in range(3000))


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, data_root, tmp_path, limit_broadcasts
):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 3 == 0:
            raise RuntimeError("a made-up failure")

    def inject_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    dataset = Dataset(spark, str(data_root / "sf0.001"))
    expected = collect_rows(grading.analyze_fields(spark, dataset.folder))
    limit_broadcasts(30_000)
    setup = replace(
        dataset.setup(),
        model_dir=f"{tmp_path}/m",
        examples=inject_failures(dataset.annotations()),
    )
    analysis = analyze_catalog(
        spark, inject_failures(dataset.catalog()), setup, f"{tmp_path}/report"
    )
    assert_same_rows(collect_rows(analysis.select(*expected[0])), expected)


def test_selects_rows_by_rank_across_partitions(spark):
    count = 600_000
    df = spark.range(count).selectExpr(f"id * 7919 % {count} AS n", "xxhash64(id) AS x")
    ranks = [1, 2, *range(999, count, 9973), count]
    assert {rank: row.n + 1 for rank, row in get_rows_at_ranks(df, ranks).items()} == {
        rank: rank for rank in ranks
    }
    assert get_rows_at_ranks(df.limit(0), []) == {}


def test_latest_per_key_ranks_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 5, -9), (1, 4, 3)], "key int, time int, id int"
    )
    assert latest_per_key(df, ["key"], ["time", "id"]).collect() == [(1, 5, -9)]


def test_optimizer_barrier_prevents_regex_reevaluation_in_filter(spark):
    match_count = F.regexp_count(F.col("id").cast("string"), F.lit("1"))
    barrier_df = add_optimizer_barrier(
        spark.range(20).withColumn("found", match_count), "found"
    )
    filtered_df = barrier_df.filter("found > 0 AND found < 2")
    assert filtered_df.count() == 10
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1


def test_downstream_filter_and_join_do_not_recompute_analysis(
    spark, data_dir, analyzer
):
    analysis = analyzer.analyze(
        clean_records(Dataset(spark, data_dir).table("field_catalog"))
    )
    filtered_df = analysis.filter(
        "requires_review AND profile.fixed_length AND field_id > 7"
    )
    plan = get_physical_plan(
        filtered_df.join(make_sheet(spark, {"level": "L4"}), "level")
    )
    assert plan.count("ArrowEvalPython") == plan.count("mask(") == 1
    assert "GreaterThan(field_id,7)" in plan


def test_apply_rules_avoids_joins_and_shuffles(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    records = clean_records(dataset.table("field_catalog"))
    plan = get_physical_plan(rules.apply_rules(records, dataset.rule_book()))
    assert "Exchange" not in plan and "Join" not in plan


def test_analysis_uses_single_scan_and_single_python_udf_evaluation(
    spark, data_dir, analyzer
):
    records = clean_records(Dataset(spark, data_dir).table("field_catalog"))
    plan = get_physical_plan(analyzer.analyze(records))
    assert (
        plan.count("FileScan")
        == plan.count("EvalPython")
        == plan.count("ArrowEvalPython")
        == 1
    )
    assert not any(operator in plan for operator in ["Exchange", "Join", "Window"])


def test_cell_jobs_prune_columns_and_reduce_before_shuffle(spark, data_dir):
    cells = Dataset(spark, data_dir).table("column_values")
    for job in (scanning.scan_cells, profiling.estimate_uniqueness):
        plan = get_physical_plan(job(cells))
        assert "ReadSchema: struct<field_id:bigint,cell_text:string>" in plan
        assert plan.count("Exchange") == 1 and "partial_" in plan
    assert ", 3, Partial" in get_physical_plan(sampling.sample_values(cells))


def test_estimate_pattern_ratios_does_not_shuffle_cell_text(spark, data_dir):
    estimates = sampling.estimate_pattern_ratios(
        Dataset(spark, data_dir).table("column_values")
    )
    nodes = get_physical_plan(estimates).splitlines()
    shuffle_inputs = [
        child for node, child in pairwise(nodes) if "Exchange hashpartitioning" in node
    ]
    assert shuffle_inputs and all(
        "partial_sum" in node and "cell_text" not in node for node in shuffle_inputs
    )


def test_local_checkpoint_dir_on_cluster_warns():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "file:/scratch")
    with pytest.warns(UserWarning, match="every machine"):
        get_shared_dir(SimpleNamespace(sparkContext=context))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_on_cluster_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
