"""Dictionary-based word segmentation for Chinese comments.

By default a whole run of Chinese characters is one token, so `客户手机号` and `备用手机号` share
no tokens. `with_comment_words` segments runs by forward maximum matching, using a supplied
dictionary or one that `learn_dictionary` learns from the comments. When present, its output columns
are used for all downstream tokenization, and a model stores the dictionary it was trained with.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.text import HAN, has_han
from fieldsieve.functions.tokens import ASCII_WORD, tokenize_comment
from fieldsieve.operators.scale import (
    get_broadcast_limit,
    join_lookup,
    estimate_table_bytes,
)
from fieldsieve.session import materialize
from fieldsieve.sources.schemas import COMMENT_COLUMNS, require_columns

# Number of word lengths evaluated per pass. Learning stops when a pass finds no candidates.
LENGTHS_PER_PASS = 6


def learn_dictionary(records: DataFrame, min_diversity: float = 0.3) -> DataFrame:
    """Learn a `word` dictionary from the records' Chinese comments, without a seed word list.

    The next character is predictable within a word but not at its boundaries. An n-gram is a
    candidate if, on each side, no single neighbor accounts for more than `1 - min_diversity` of its
    occurrences. Candidates that just concatenate two shorter ones are dropped so that phrases can
    share tokens. Character runs are deduplicated before counting.
    """
    run = F.explode(F.regexp_extract_all("comment", F.lit(f"[{HAN}]{{2,}}"), 0))
    runs = materialize(
        _distinct_chinese_comments(records).select(run.alias("run")).distinct()
    )
    candidate_dfs = []
    for min_length in count(2, LENGTHS_PER_PASS):
        max_length = min_length + LENGTHS_PER_PASS - 1
        candidate_dfs.append(
            materialize(
                _find_candidate_words(runs, min_length, max_length, min_diversity)
            )
        )
        if candidate_dfs[-1].isEmpty():
            break
    candidates = reduce(DataFrame.union, candidate_dfs)
    return candidates.join(_find_compound_phrases(candidates), "word", "left_anti")


def _find_candidate_words(
    runs: DataFrame, min_length: int, max_length: int, min_diversity: float
) -> DataFrame:
    # A context is an n-gram plus its left and right neighbors; a space marks a run boundary.
    padded = F.concat(F.lit(" "), "run", F.lit(" "))
    ngrams = _char_ngrams(padded, ".", min_length + 2, max_length + 2)
    contexts = runs.select(F.explode(ngrams).alias("context"))
    context = F.col("context")
    neighbors = contexts.select(
        F.substring(context, 2, F.length(context) - 2).alias("word"),
        F.posexplode(F.array(context.substr(1, 1), context.substr(-1, 1))).alias(
            "side", "next"
        ),
    )
    max_neighbor_count = F.max(
        F.when(F.col("next") != " ", F.col("count")).otherwise(1)
    )
    return (
        neighbors.groupBy("word", "side", "next")
        .count()
        .groupBy("word", "side")
        .agg((1 - max_neighbor_count / F.sum("count")).alias("freedom"))
        .groupBy("word")
        .agg(F.min("freedom").alias("freedom"))
        .filter(F.col("freedom") >= min_diversity)
        .select("word")
    )


def _find_compound_phrases(candidates: DataFrame) -> DataFrame:
    """Return candidates that split into two candidates, or a candidate and a single character."""
    word, split_pos = F.col("word"), F.col("cut")
    parts = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length(word) - 1))
    )
    parts = parts.withColumn(
        "part",
        F.explode(F.array(F.left(word, split_pos), F.substr(word, split_pos + 1))),
    )
    matched_parts = join_lookup(parts, candidates.select(word.alias("part")), "part")
    coverage_df = matched_parts.groupBy(word, split_pos).agg(
        F.sum(F.length("part")).alias("covered")
    )
    return coverage_df.filter(F.col("covered") >= F.length(word) - 1).select(word)


def with_comment_words(records: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Add `<comment>_words` for each comment column. No-op if `dictionary` is None.

    Matches the longest dictionary `word` at each position, falling back to a single character.
    Each distinct comment is segmented once, against only the words it contains, so the dictionary
    can be any size.
    """
    if dictionary is None:
        return records
    require_columns(dictionary, ["word"], "dictionary")
    is_chinese = F.col("word").rlike(rf"\A[{HAN}]{{2,}}\z")
    vocabulary = materialize(dictionary.select("word").filter(is_chinese).distinct())
    max_length = vocabulary.agg(F.max(F.length("word"))).first()[0] or 2

    comments = materialize(
        _distinct_chinese_comments(records).withColumn("digest", F.sha2("comment", 256))
    )
    ngrams = F.array_distinct(_char_ngrams(F.col("comment"), f"[{HAN}]", 2, max_length))
    matches = join_lookup(
        comments.select("digest", F.explode(ngrams).alias("word")), vocabulary, "word"
    )
    longest_first = F.sort_array(
        F.collect_list(F.struct(F.length("word"), "word")), asc=False
    )
    words_by_comment = matches.groupBy("digest").agg(
        longest_first.word.alias("own_words")
    )
    token_regex = F.concat_ws("|", "own_words", F.lit(f"[{HAN}]"), F.lit(ASCII_WORD))
    tokens = F.transform(F.regexp_extract_all("comment", token_regex, 0), F.lower)
    comments_with_words = comments.join(
        words_by_comment.hint("merge"), "digest", "left"
    )
    segmented_df = materialize(
        comments_with_words.select("comment", tokens.alias("words"))
    )

    lookup_bytes = estimate_table_bytes(segmented_df)
    for comment_col in COMMENT_COLUMNS:
        if lookup_bytes > get_broadcast_limit(records.sparkSession):
            records = materialize(records)
        words_col = f"{comment_col}_words"
        joined_df = join_lookup(
            records,
            segmented_df.toDF(comment_col, words_col),
            comment_col,
            "left",
            lookup_bytes,
        )
        fallback_tokens = F.transform(tokenize_comment(comment_col), F.lower)
        records = joined_df.withColumn(
            words_col, F.coalesce(words_col, fallback_tokens)
        )
    return records


def _distinct_chinese_comments(records: DataFrame) -> DataFrame:
    comments = records.select(F.explode(F.array(*COMMENT_COLUMNS)).alias("comment"))
    return comments.filter(has_han(F.col("comment"))).distinct()


def _char_ngrams(
    text: Column, char_pattern: str, min_length: int, max_length: int
) -> Column:
    """Extract all n-grams of `char_pattern` from `text` in the length range, including overlaps."""
    regexes = (
        f"(?=({char_pattern}{{{length}}}))"
        for length in range(min_length, max_length + 1)
    )
    return F.concat(*(F.regexp_extract_all(text, F.lit(regex)) for regex in regexes))
