"""Feature extraction for the model and reports: matched patterns, profiles, tokens and evidence.

Sample values contribute only through the profile and pattern names. Raw values never appear in the
feature text or the evidence, so both are safe to store and share.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions import patterns, profiles, tokens
from fieldsieve.functions.arrays import non_empty_array_of
from fieldsieve.operators.formats import with_pattern_mask
from fieldsieve.operators.scale import add_optimizer_barrier
from fieldsieve.operators.segmentation import with_comment_words
from fieldsieve.sources.schemas import COMMENT_COLUMNS

METADATA_COLUMNS = [
    "table_name",
    "table_comment",
    "column_name",
    "column_comment",
    "data_type",
    "business_context",
]
FLAG_TOKENS = {
    "nullable": "nullable",
    "is_primary_key": "primary_key",
    "is_unique": "unique",
}


def metadata_text() -> Column:
    """Concatenate a record's metadata columns, excluding samples and flags."""
    return F.concat_ws(" ", *METADATA_COLUMNS)


def split_record_names() -> Column:
    """Split a record's table and column names into words without normalizing them."""
    return tokens.name_pieces(F.concat_ws(" ", "table_name", "column_name"))


def with_patterns(records: DataFrame) -> DataFrame:
    """Add `matched_patterns`: the patterns found in the concatenated metadata and samples."""
    return _decode_pattern_mask(
        _with_field_pattern_mask(records, metadata_text(), "samples")
    )


def with_sample_profile(records: DataFrame) -> DataFrame:
    """Add a `profile` computed from each record's inline samples."""
    return _with_profile(_with_field_pattern_mask(records, "samples")).drop(
        "pattern_mask"
    )


def extract_features(
    records: DataFrame, dictionary: DataFrame | None = None
) -> DataFrame:
    """Add `matched_patterns`, `profile` and `feature_text` using each record's inline samples.

    If a `dictionary` is given, it is used to segment Chinese comments.
    """
    with_mask = _with_field_pattern_mask(
        with_comment_words(records, dictionary), metadata_text(), "samples"
    )
    return with_feature_text(_decode_pattern_mask(_with_profile(with_mask)))


def extract_loose_features(
    records: DataFrame, dictionary: DataFrame | None = None
) -> DataFrame:
    """Like `extract_features`, but for raw records with string flags and possibly empty samples.

    Flag tokens use the lowercased string value. The flags are then overwritten from `set_flags`.
    """
    normalized = records.withColumns({flag: F.lower(flag) for flag in FLAG_TOKENS})
    with_mask = _with_field_pattern_mask(
        with_comment_words(normalized, dictionary), metadata_text(), "samples"
    )
    profiled = _with_profile(
        with_mask.withColumn("samples", F.array_remove("samples", ""))
    )
    features = with_feature_text(_decode_pattern_mask(profiled))
    return features.withColumns(
        {flag: F.col("set_flags")[flag] for flag in FLAG_TOKENS}
    )


def _with_field_pattern_mask(
    records: DataFrame, *search_cols: Column | str
) -> DataFrame:
    return with_pattern_mask(
        records, F.concat_ws(" ", *search_cols), patterns.FIELD_PATTERNS
    )


def _decode_pattern_mask(df: DataFrame) -> DataFrame:
    return df.withColumn("matched_patterns", patterns.pattern_names()).drop(
        "pattern_mask"
    )


def _with_profile(df: DataFrame) -> DataFrame:
    with_stats = add_optimizer_barrier(
        df.withColumn("_tally", profiles.tally_of_list("samples")), "_tally"
    )
    return with_stats.withColumn("profile", profiles.profile_of("_tally")).drop(
        "_tally"
    )


def tokenize_records(records: DataFrame) -> dict[str, Column]:
    """Tokenize names and comments, returning word arrays keyed by the source tag for their tokens.

    An array column named `<comment>_words` overrides the built-in tokenization of that comment.
    This is the extension point for the dictionary segmenter or a custom tokenizer.
    """
    words = {
        source: tokens.tokenize_name(F.col(f"{source}_name"))
        for source in ("table", "column")
    }
    for comment in COMMENT_COLUMNS:
        is_tokenized = f"{comment}_words" in records.columns
        words[comment] = (
            F.col(f"{comment}_words")
            if is_tokenized
            else tokens.tokenize_comment(comment)
        )
    return words


@cache
def _content_tokens() -> list[Column]:
    return [
        tokens.type_tokens(F.col("data_type")),
        non_empty_array_of(
            *(
                tokens.flag_token(F.col(flag), name)
                for flag, name in FLAG_TOKENS.items()
            )
        ),
        profiles.profile_tokens(F.col("profile")),
        patterns.pattern_tokens(F.col("matched_patterns")),
    ]


def with_feature_text(profiled: DataFrame) -> DataFrame:
    """Add `feature_text`, the model's input, to records with a `profile` and `matched_patterns`."""
    words = tokenize_records(profiled)
    word_tokens = F.concat(
        *(tokens.joined_word_tokens(words[source], source) for source in words)
    )
    feature_text = F.concat_ws(" ", word_tokens, *_content_tokens())
    return profiled.withColumn("feature_text", F.ltrim(feature_text))


def token_count(features: DataFrame) -> Column:
    """Count the tokens in a record's `feature_text`. A single token may contain spaces."""
    return sum(map(F.size, [*tokenize_records(features).values(), *_content_tokens()]))


@cache
def evidence_features() -> Column:
    """Return sorted, deduplicated, human-readable evidence for a featurized record's label."""
    profile = F.col("profile")
    # Chinese report text: table, primary key, unique, fixed length, mostly unique, average length.
    descriptions = non_empty_array_of(
        F.when(F.col("table_name") != "", F.concat("table_name", F.lit("表"))),
        F.col("column_comment"),
        F.when(F.col("is_primary_key"), "主键字段"),
        F.when(F.col("is_unique"), "唯一字段"),
        F.when(profile.fixed_length, "样本固定长度"),
        F.when(profile.high_unique_ratio, "样本高唯一率"),
        F.concat(F.lit("平均长度约"), profiles.format_average_length(profile)),
    )
    pattern_evidence = patterns.pattern_evidence(F.col("matched_patterns"))
    return F.sort_array(F.array_union(pattern_evidence, descriptions))


def summarize_data_types(records: DataFrame) -> DataFrame:
    """Return the field count, tokens and type family for each raw `data_type` value."""
    type_counts = records.groupBy("data_type").agg(F.count("*").alias("field_count"))
    with_tokens = type_counts.withColumn(
        "type_tokens", tokens.type_tokens(F.col("data_type"))
    )
    return with_tokens.withColumn("type_family", F.get("type_tokens", 1))
