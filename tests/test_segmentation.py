"""Tests for dictionary-based word segmentation of Chinese comments."""

from __future__ import annotations

import itertools
import re
from dataclasses import replace

from fieldsieve.functions.text import HAN
from fieldsieve.operators.features import extract_features
from fieldsieve.operators.profiling import count_values
from fieldsieve.operators.segmentation import learn_dictionary, with_comment_words
from fieldsieve.plans import training
from fieldsieve.plans.evaluation import compare_segmentation
from fieldsieve.queries import evaluating, features
from fieldsieve.queries.dataset import Dataset
from fieldsieve.sources.schemas import COMMENT_COLUMNS
from tests.support import (
    make_timestamp,
    collect_by_key,
    make_column_values,
    make_records,
    collect_rows,
    make_sheet,
    make_table,
)


def longest_matches(comment: str, dictionary: set[str]):
    for run in re.findall(f"[{HAN}]+|[A-Za-z0-9_]+", comment):
        while run:
            matches = (
                run[:size]
                for size in range(len(run), 1, -1)
                if run[:size] in dictionary
            )
            word = run if run.isascii() else next(matches, run[0])
            yield word.lower()
            run = run.removeprefix(word)


def test_learned_dictionary_recovers_original_words(spark):
    entities = ["客户", "员工", "供应商"]
    modifiers = ["备用", "常用", "历史"]
    phrases = list(
        itertools.product(
            entities, modifiers, ["移动电话号", "邮箱", "开户银行", "统一社会信任代码"]
        )
    )
    records = make_records(
        spark, *({"column_comment": "".join(words)} for words in phrases)
    )
    segmented = collect_by_key(with_comment_words(records, learn_dictionary(records)))
    assert [
        tuple(segmented[n]["column_comment_words"]) for n in sorted(segmented)
    ] == phrases


def test_custom_dictionary_determines_feature_tokens(spark):
    words = ["手机", "手机号", "手机号", None, "(", ""]
    dictionary = make_sheet(spark, *({"word": word} for word in words))
    records = make_records(
        spark, {"table_comment": "旧手机号，Tel_2"}, {"table_comment": "A b"}, {}
    )
    rows = collect_by_key(extract_features(with_comment_words(records, dictionary)))
    assert [rows[n]["table_comment_words"] for n in (1, 2, 3)] == [
        ["旧", "手机号", "tel_2"],
        ["a", "b"],
        [],
    ]
    assert "table_comment_手机号" in rows[1]["feature_text"].split()


def test_catalog_segmentation_uses_longest_match_and_reduces_vocabulary(
    spark, data_dir
):
    records = Dataset(spark, data_dir).records()
    dictionary = {
        row.word for row in features.learn_comment_dictionary(spark, data_dir).collect()
    }
    segmented = collect_by_key(features.segment_chinese_comments(spark, data_dir))
    assert len(segmented) == records.count()
    for record, column in itertools.product(collect_rows(records), COMMENT_COLUMNS):
        expected = [
            f"{column}_{word}" for word in longest_matches(record[column], dictionary)
        ]
        assert segmented[record["field_id"]][f"{column}_tokens"] == expected

    def get_chinese_tokens(rows) -> set[str]:
        tokens = (token for row in rows for token in row["column_comment_tokens"])
        return {token for token in tokens if not token.isascii()}

    unsegmented_tokens = get_chinese_tokens(
        collect_rows(features.comment_tokens(spark, data_dir))
    )
    assert len(get_chinese_tokens(segmented.values())) < len(unsegmented_tokens) / 2


def test_saved_model_segments_new_comments_with_its_dictionary(spark, tmp_path):
    comments = [("读者常用移动电话号", "phone"), ("书名", "title"), ("副标题", "title")]
    rows = [{"column_comment": text, "label_id": label} for text, label in comments]
    examples = make_table(spark, "labeled_fields", rows)
    unseen_df = make_table(
        spark, "field_catalog", [{"column_comment": "旧的常用移动电话号"}]
    )

    def train_and_predict(dictionary) -> dict:
        training.train_model(
            spark, examples, f"{tmp_path}/model", dictionary=dictionary
        )
        paths = (f"{tmp_path}/model", f"{tmp_path}/out")
        return training.predict_categories(spark, unseen_df, *paths).first()

    assert train_and_predict(None).predicted_category == "title"
    prediction = train_and_predict(make_sheet(spark, {"word": "移动电话号"}))
    assert prediction.predicted_category == "phone"
    assert "column_comment_移动电话号" in prediction.feature_text.split()


def test_analyzer_uses_training_dictionary(spark, tmp_path, example_setup):
    dictionary = make_sheet(spark, {"word": "提醒号码"})
    analyzer = replace(
        example_setup, model_dir=str(tmp_path), dictionary=dictionary
    ).load(spark)
    records = make_records(spark, {"column_comment": "旧提醒号码"})
    value_analysis = analyzer.analyze_values(
        records, count_values(make_column_values(spark, {1: ["7"]}))
    )
    for analysis in (analyzer.analyze(records), value_analysis):
        assert "column_comment_提醒号码" in analysis.first().feature_text.split()


def test_segmentation_generalizes_to_unseen_comments(spark):
    subject_labels = {"手机号": "phone", "邮箱": "email", "开户银行": "bank"}
    phrases = itertools.product(
        ["客户", "员工", "供应商"], ["备用", "常用", "历史"], subject_labels
    )
    rows = [
        {
            "column_comment": comment,
            "label_id": subject_labels[subject],
            "labeled_at": make_timestamp(day),
        }
        for entity, modifier, subject in phrases
        for comment, day in [
            (entity + modifier + subject, 1),
            (modifier + entity + subject, 20),
        ]
    ]
    comparison = compare_segmentation(
        spark, make_table(spark, "labeled_fields", rows), make_timestamp(10)
    )
    accuracies = dict(comparison.select("tokens", "overall_accuracy").collect())
    assert accuracies == {"whole_runs": 0.3333, "dictionary_words": 1.0}


def test_both_tokenizers_are_evaluated_on_same_holdout_set(spark, data_dir):
    rows = collect_rows(evaluating.segmentation_effect(spark, data_dir))
    baseline = collect_by_key(
        evaluating.boost_effect(spark, data_dir), "expected_label"
    )
    assert len(rows) == 2 * len(baseline)
    for row in rows:
        assert row["total"] == baseline[row["label"]]["support"]
        assert row["overall_accuracy"] >= 0.7
        if row["tokens"] == "whole_runs":
            assert row["correct"] == baseline[row["label"]]["plain_correct"]
