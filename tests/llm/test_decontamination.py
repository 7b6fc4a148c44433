"""Contamination detection tests: latent space on known topics, and recall against brute force."""

from __future__ import annotations

import random
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldsieve.llm.decontamination import (
    BenchmarkMatcher,
    LeakSettings,
    common_subsequence_weight,
    drop_contaminated,
    flag_contamination,
)
from fieldsieve.llm.latent import LatentSettings, fit_latent_space, tokenize_lowercase
from fieldsieve.llm.queries import benchmark_leaks
from tests.llm.support import (
    generate_text,
    table,
    collect_sorted_tuples,
    sort_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string, answer string"
SMALL_LATENT_SETTINGS = LatentSettings(bucket_bits=12)


def perturb_words(rng: random.Random, text: str, fraction: float) -> str:
    """Apply a random substitution, deletion or insertion to `fraction` of the words in `text`."""
    words = text.split()
    for pos in rng.sample(range(len(words)), int(fraction * len(words))):
        new_word = generate_text(rng.random(), 1)
        words[pos] = rng.choice([new_word, "", f"{words[pos]} {new_word}"])
    return " ".join(words)


def test_common_subsequence_weight_matches_recursive_reference():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, text, weights = (
            rng.integers(5, size=9),
            rng.integers(5, size=14),
            rng.random(9),
        )

        @cache
        def max_weight(i: int, j: int) -> float:
            if i == len(item) or j == len(text):
                return 0.0
            match_weight = (item[i] == text[j]) * weights[i] + max_weight(i + 1, j + 1)
            return max(max_weight(i + 1, j), max_weight(i, j + 1), match_weight)

        assert common_subsequence_weight(item, weights, text) == pytest.approx(
            max_weight(0, 0)
        )


def test_same_topic_embeddings_are_similar_without_shared_words(spark):
    topics = [[f"t{topic}w{word}" for word in range(30)] for topic in range(4)]
    rng = random.Random(1)
    docs = table(
        spark, [(n, " ".join(rng.sample(topics[n % 4], 16))) for n in range(400)]
    )
    space = fit_latent_space(docs, LatentSettings(bucket_bits=14, rank=4))
    queries = [
        " ".join(words) for words in (topics[0][:8], topics[0][8:16], topics[1][:8])
    ]
    anchor, same_topic, other_topic = next(
        space.embed(tokenize_lowercase(pa.array(queries)))
    ).vectors
    assert anchor @ same_topic > 0.95
    assert abs(anchor @ other_topic) < 0.2


def test_latent_space_captures_rare_topics_in_large_corpus(spark):
    topics = [[f"t{topic}w{word}" for word in range(16)] for topic in range(12)]
    rare_docs = table(
        spark, [(n, " ".join(words * 20)) for n, words in enumerate(topics)]
    )
    filler_docs = spark.range(400_000, numPartitions=4).withColumn(
        "text", F.lit("filler")
    )
    space = fit_latent_space(rare_docs.union(filler_docs), LatentSettings(rank=16))
    halves = [" ".join(half) for words in topics for half in (words[:8], words[8:])]
    vectors = next(space.embed(tokenize_lowercase(pa.array(halves)))).vectors
    assert (vectors[::2] * vectors[1::2]).sum(axis=1).min() > 0.95


def test_retrieval_reaches_90_percent_recall_against_brute_force(spark):
    rng = random.Random(2)
    items = [
        (n, generate_text(-1 - n / 100, rng.randrange(12, 90)), "") for n in range(20)
    ]
    leaks = (perturb_words(rng, items[n % 20][1], n % 3 / 10) for n in range(240))
    texts = [
        f"{generate_text(n, n % 79)} {leak} {generate_text(n + 0.5, 60)}"
        for n, leak in enumerate(leaks)
    ]
    corpus = texts + [generate_text(1000 + n, 500) for n in range(300)]
    space = fit_latent_space(table(spark, list(enumerate(corpus))))
    tokens = tokenize_lowercase(pa.array(texts))
    benchmark = table(spark, items, ITEMS_SCHEMA).toArrow()
    matcher = BenchmarkMatcher(benchmark, space, LeakSettings())

    def weighted_overlap(text_idx: int, item_idx: int) -> float:
        item_tokens = matcher.words.of_text(item_idx)
        weights = matcher.weights[matcher.words.span(item_idx)]
        return (
            common_subsequence_weight(item_tokens, weights, tokens.of_text(text_idx))
            / weights.sum()
        )

    brute_force_pairs = {
        pair
        for pair in product(range(240), range(20))
        if weighted_overlap(*pair) >= 0.6
    }
    assert brute_force_pairs == {(n, n % 20) for n in range(240)}
    retrieved_pairs = {leak[:2] for leak in matcher.leaks(tokens, space)}
    assert retrieved_pairs <= brute_force_pairs
    assert len(retrieved_pairs) >= 0.9 * len(brute_force_pairs)


def test_benchmark_leaks_query_flags_exactly_the_documents_quoting_an_item(
    spark, data_dir
):
    def load_normalized(name: str) -> list:
        normalized_text = F.trim(
            F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"(?U)\W+", " ")
        )
        return (
            spark.read.parquet(f"{data_dir}/{name}.parquet")
            .withColumn("text", normalized_text)
            .collect()
        )

    items = load_normalized("benchmark")
    item_ids_by_doc = {
        doc.doc_id: [i.item_id for i in items if i.text in doc.text]
        for doc in load_normalized("documents")
    }
    flags = benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert any(item_ids_by_doc.values())
    assert collect_sorted_tuples(flags) == sort_rows(
        (doc_id, bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()
    )


def test_half_matched_item_is_flagged_only_with_its_answer(spark):
    question = [f"q{n}" for n in range(30)]
    first_half = " ".join(question[:15])
    rows = [(1, f"{first_half} it is forty two"), (2, f"{first_half} it is unknown")]
    rows.append((3, " ".join(question[:15:-1])))
    docs = table(spark, rows + [(10 + n, generate_text(n, 300)) for n in range(100)])
    benchmark = table(spark, [(7, " ".join(question), "Forty-two")], ITEMS_SCHEMA)
    flags = flag_contamination(
        docs, benchmark, LeakSettings(latent=SMALL_LATENT_SETTINGS)
    )
    assert collect_sorted_tuples(
        flags.filter("contaminated").select("doc_id", "answer_found")
    ) == [(1, True)]


def test_excerpt_of_long_item_is_flagged_unless_too_short(spark):
    item = generate_text(-5.5, 600).split()
    excerpts = {n: " ".join(item[5 * n :][: 18 if n < 100 else 7]) for n in range(115)}
    rows = [
        (
            n,
            f"{generate_text(n, n)} {excerpts.get(n, '')} {generate_text(n + 0.5, 300)}",
        )
        for n in range(300)
    ]
    flags = flag_contamination(
        table(spark, rows), table(spark, [(1, " ".join(item), "")], ITEMS_SCHEMA)
    )
    flagged_ids = {row.doc_id for row in flags.filter("contaminated").collect()}
    assert flagged_ids <= set(range(100)) and len(flagged_ids) >= 90


def test_detects_short_items_in_repetitive_text_and_many_near_duplicates(spark):
    short_item = generate_text(-3.5, 14)
    frequent_item = generate_text(-4.5, 20)
    rows = [(n, "buy " * (40 + n) + short_item + " now" * 40) for n in range(16)]
    rows += [
        (100 + n, f"{generate_text(0, 16)} {frequent_item} {generate_text(n, 10)}")
        for n in range(200)
    ]
    docs = table(
        spark, rows + [(1000 + n, generate_text(n + 0.5, 200)) for n in range(400)]
    )
    flags = flag_contamination(
        docs, table(spark, [(1, short_item, ""), (2, frequent_item, "")], ITEMS_SCHEMA)
    )
    assert {row.doc_id for row in flags.filter("contaminated").collect()} == dict(
        rows
    ).keys()


def test_very_short_item_requires_full_match_and_nearby_answer(spark):
    # The questions and answers are synthetic.
    question = "Which river runs through old Zembla town?"
    choice_question = "Red or blue?"
    items = [
        (1, question, "The Onhava"),
        (2, choice_question, "blue"),
        (3, "Zembla", None),
    ]
    cases = [
        (
            f"{generate_text(1, 5000)} {question.upper()} It is the Onhava. {generate_text(2, 50)}",
            [1],
        ),
        (f"The Onhava, of course: {question}", [1]),
        (
            f"{question} {generate_text(3, 200)} {question} The Onhava. {choice_question} Blue!",
            [1, 2],
        ),
        (f"{question} {generate_text(4, 200)} the Onhava", []),
        (f"{question.replace('old', 'new')} The Onhava", []),
        ("The Onhava. Which river runs", []),
        ("through old Zembla town? The Onhava", []),
        (choice_question, []),
    ]
    docs = table(spark, [(n, text) for n, (text, _) in enumerate(cases)]).coalesce(1)
    flags = flag_contamination(
        docs,
        table(spark, items, ITEMS_SCHEMA),
        LeakSettings(latent=SMALL_LATENT_SETTINGS),
    )
    expected = [(n, item_ids) for n, (_, item_ids) in enumerate(cases)]
    assert collect_sorted_tuples(flags.select("doc_id", "item_ids")) == expected


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    first_item = generate_text(-1.5, 40)
    second_item = generate_text(-2.5, 25)
    items = [
        (1, first_item, None),
        (1, first_item, None),
        (None, second_item, ""),
        (3, None, None),
        (4, "ka lo", ""),
    ]
    rows = [
        (1, f"{generate_text(1, 100_000)} {first_item.upper()}!"),
        *[(None, second_item)] * 2,
    ]
    rows += [(2, None), (3, ""), *[(4, "ka lo")] * 2, (None, generate_text(5, 50))]
    docs = with_conflicting_columns(table(spark, rows))
    benchmark = table(spark, items, ITEMS_SCHEMA)
    settings = LeakSettings(block_bytes=400, latent=SMALL_LATENT_SETTINGS)
    assert drop_contaminated(docs, benchmark, settings).collect() == docs.collect()[3:]
    flags = flag_contamination(docs, benchmark, settings).filter("contaminated")
    assert collect_sorted_tuples(flags.select("doc_id", "item_ids")) == sort_rows(
        [(1, [1]), (None, []), (None, [])]
    )


def test_handles_single_row_and_empty_tables(spark):
    item = generate_text(1, 14)
    settings = LeakSettings(latent=SMALL_LATENT_SETTINGS)
    docs = table(spark, [(1, f"{generate_text(2, 9)} {item}")])
    benchmark = table(spark, [(1, item, "")], ITEMS_SCHEMA)
    assert flag_contamination(docs, benchmark, settings).first().contaminated
    assert (
        not flag_contamination(docs, benchmark.limit(0), settings).first().contaminated
    )
    assert flag_contamination(docs.limit(0), benchmark, settings).count() == 0
