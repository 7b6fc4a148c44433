"""End-to-end field analysis: feature extraction, classification and grading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal, empty_string_array
from fieldsieve.functions.patterns import FIELD_PATTERNS
from fieldsieve.operators import features, rules
from fieldsieve.operators.bayes import Model
from fieldsieve.operators.classification import classify
from fieldsieve.operators.grading import REVIEW_THRESHOLD, grade
from fieldsieve.operators.profiling import profile_values
from fieldsieve.operators.segmentation import with_comment_words
from fieldsieve.sources.sheets import LabelCatalog, RuleSet

# Output columns of an analysis, excluding samples and model inputs.
VERDICT_COLUMNS = [
    "table_name",
    "column_name",
    "label_id",
    "category",
    "classification_confidence",
    "need_review",
    "level",
    "level_name",
    "grading_confidence",
    "requires_review",
    "controls",
    "matched_rules",
    "risk_tags",
    "legal_basis",
    "rule_category_level1",
    "rule_category_level2",
    "reason",
    "grading_source",
]


@dataclass(frozen=True)
class Analyzer:
    """Classifies and grades fields using a model, a label catalog and a rule set."""

    model: Model
    labels: LabelCatalog
    book: RuleSet
    review_threshold: float = REVIEW_THRESHOLD

    def analyze(self, records: DataFrame) -> DataFrame:
        """Add features, a classification and a grade to each record, based on its samples."""
        return self.judge(self.match(records))

    def verdicts(
        self, records: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Like `analyze`, but return only `passthrough_cols` and `VERDICT_COLUMNS`.

        Samples and profiles are pruned after use, before a large model materializes the rows.
        """
        required_cols = [
            *features.METADATA_COLUMNS,
            "matched_patterns",
            "feature_text",
            "rule_hits",
        ]
        matched_df = self.match(records).select(
            *dict.fromkeys([*passthrough_cols, *required_cols])
        )
        return self.judge(matched_df).select(*passthrough_cols, *VERDICT_COLUMNS)

    def match(self, records: DataFrame) -> DataFrame:
        """Extract features and match rules. Uses only the dictionary from the model."""
        return rules.with_rule_hits(
            features.extract_features(records, self.model.dictionary), self.book
        )

    def analyze_values(self, records: DataFrame, value_counts: DataFrame) -> DataFrame:
        """Analyze the records present in `value_counts`, using all of their values.

        Each value is matched individually, and the matches are aggregated into counters and a set
        of rules. This detects one value among billions without collecting a field's values in a
        single task.
        """
        profiles_df = profile_values(
            value_counts, hits=rules.match_rules(self.book, "value")
        )

        tokenized_df = with_comment_words(records, self.model.dictionary)
        metadata_df = tokenized_df.withColumns(
            {"sample_value": F.lit(""), "samples": empty_string_array()}
        )
        patterns_df = features.with_patterns(
            metadata_df.join(profiles_df.hint("merge"), "field_id")
        )
        all_patterns = F.concat("matched_patterns", "profile.pattern_names")
        merged_df = patterns_df.withColumn(
            "matched_patterns",
            F.array_intersect(array_literal(FIELD_PATTERNS, "string"), all_patterns),
        )
        metadata_hits = rules.match_rules(
            self.book, features.metadata_text(), "matched_patterns"
        )
        hits = F.sort_array(F.array_union(metadata_hits, "value_hits"))
        matched_df = features.with_feature_text(merged_df).withColumn("rule_hits", hits)
        return self.judge(matched_df.drop("value_hits"))

    def judge(self, matched_df: DataFrame, entries: str | None = None) -> DataFrame:
        """Classify and grade matched records. `entries` is passed through to `classify`."""
        classified_df = classify(matched_df, self.model, self.labels, entries=entries)
        return grade(classified_df, self.labels, self.book, self.review_threshold)
