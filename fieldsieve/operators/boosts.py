"""Score boosts from catalogue keywords and format patterns that adjust the model's probabilities.

Boosts are stored as integer tenths so that their sums are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import bind_once, array_literal, elements_at
from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.keywords import (
    KeywordSearch,
    delimit_keyword,
    join_delimited_words,
)
from fieldsieve.operators.features import metadata_text, split_record_names
from fieldsieve.sources.sheets import LabelCatalog

# Boost added to a label's score when a field matches a pattern: (pattern, label, boost).
PATTERN_BOOSTS = [
    ("mobile_phone", "mobile_phone", 1.4),
    ("email", "email", 1.4),
    ("id_number", "id_number", 1.6),
    ("bank_card", "bank_card", 1.6),
    ("ip_address", "ip_address", 1.2),
    ("mac_address", "device_id", 1.4),
    ("location", "precise_location", 1.2),
    ("secret_token", "auth_token", 1.4),
    ("secret_token", "password", 0.6),
    ("amount", "transaction_amount", 1.2),
]


@dataclass(frozen=True)
class Boost:
    """A label's score increase when a field matches either a catalogue `keyword` or a `pattern`."""

    label_id: str
    tenths: int
    keyword_no: int | None = None
    keyword: str | None = None
    pattern: str | None = None


def keyword_weight(keyword: str) -> float:
    """Weight compound names and longer Chinese words higher, as they match by chance less often."""
    if keyword.isascii():
        return 1.3 if "_" in keyword else 1.0
    return {1: 1.0, 2: 1.0, 3: 1.3}.get(len(keyword), 1.6)


def _build_boosts(labels: LabelCatalog) -> list[Boost]:
    keyword_boosts = [
        Boost(
            label["label_id"],
            round(10 * keyword_weight(keyword.lower())),
            keyword_no,
            keyword,
        )
        for label in labels.rows
        for keyword_no, keyword in enumerate(label["keywords"], 1)
    ]
    pattern_boosts = [
        Boost(label_id, round(10 * boost), pattern=pattern)
        for pattern, label_id, boost in PATTERN_BOOSTS
    ]
    return keyword_boosts + pattern_boosts


def boost_search_columns() -> list[Column]:
    """Return the columns searched for boosts: metadata text, name words and matched patterns."""
    return [
        metadata_text(),
        join_delimited_words(split_record_names()),
        join_delimited_words("matched_patterns"),
    ]


def _search(boosts: Sequence[Boost]) -> KeywordSearch:
    """Build a keyword search over `boost_search_columns` that returns indices into `boosts`.

    A plain ASCII keyword must match a whole word of the table or column name, or `pan` would match
    `company`. Compound and Chinese keywords are specific enough to match anywhere in the metadata.
    """
    phrases, name_words, patterns = [], [], []
    for index, boost in enumerate(boosts):
        if boost.pattern:
            patterns.append((delimit_keyword(boost.pattern), index))
        elif boost.keyword.lower().isascii() and "_" not in boost.keyword:
            name_words.append((delimit_keyword(boost.keyword), index))
        else:
            phrases.append((boost.keyword, index))
    return KeywordSearch(phrases, name_words, patterns)


class BoostScorer:
    """Sums boosts on executors for the labels a model was trained on."""

    def __init__(self, labels: LabelCatalog, model_labels: list[str]) -> None:
        label_to_index = {label: index for index, label in enumerate(model_labels)}
        boosts = [
            boost for boost in _build_boosts(labels) if boost.label_id in label_to_index
        ]
        self._search = _search(boosts)
        self._label_count = len(model_labels)
        self._label_nos = np.array(
            [label_to_index[boost.label_id] for boost in boosts], int
        )
        self._tenths = np.array([boost.tenths for boost in boosts], int)

    def tenths(self, *texts: pa.Array) -> np.ndarray:
        """Sum the boosts for a batch of `boost_search_columns` into a field-by-label matrix."""
        matches = self._search.in_batch(*texts)
        field_nos = matches.value_parent_indices().to_numpy()
        boost_nos = matches.flatten().to_numpy()
        totals = np.zeros((len(matches), self._label_count), np.int64)
        np.add.at(
            totals, (field_nos, self._label_nos[boost_nos]), self._tenths[boost_nos]
        )
        return totals


def _match_boosts(labels: LabelCatalog, *texts: Column) -> Column:
    """Return an array of every `Boost` that matches a record's `texts`."""
    boosts = _build_boosts(labels)
    struct_fields = "label_id:string,tenths:int,keyword_no:int,keyword:string"
    boost_array = array_literal(
        [asdict(boost) for boost in boosts], f"struct<{struct_fields}>"
    )
    return elements_at(boost_array, _search(boosts).in_columns(*texts))


def find_keyword_hits(records: DataFrame, labels: LabelCatalog) -> DataFrame:
    """Return one row per field and matching catalogue keyword."""
    metadata, names, _ = boost_search_columns()
    hits = records.select("field_id", F.inline(_match_boosts(labels, metadata, names)))
    weight = (F.col("tenths") / 10).alias("weight")
    return hits.select("field_id", "label_id", "keyword_no", "keyword", weight)


def compute_label_boosts(records: DataFrame, labels: LabelCatalog) -> DataFrame:
    """Return one row per field and boosted label. Requires a `matched_patterns` column."""

    def sum_by_label(boosts: Column) -> Column:
        keyword_boosts = F.filter(boosts, lambda boost: boost.keyword.isNotNull())
        return F.transform(
            F.array_distinct(boosts.label_id),
            lambda label: named_struct(
                label_id=label,
                keywords=_sum_boost_tenths(keyword_boosts, label),
                total=_sum_boost_tenths(boosts, label),
            ),
        )

    matched_boosts = _match_boosts(labels, *boost_search_columns())
    sums = records.select("field_id", F.inline(bind_once(matched_boosts, sum_by_label)))
    return sums.select(
        "field_id",
        "label_id",
        (sums.keywords / 10).alias("keyword_boost"),
        ((sums.total - sums.keywords) / 10).alias("pattern_boost"),
        (sums.total / 10).alias("boost"),
    )


def _sum_boost_tenths(boosts: Column, label: Column) -> Column:
    label_boosts = F.filter(boosts, lambda boost: boost.label_id == label)
    return F.aggregate(label_boosts, F.lit(0), lambda acc, boost: acc + boost.tenths)
