"""Multi-pattern text search for the keywords in a manually maintained sheet.

Spark tests one literal at a time, so its cost grows with the number of keywords. An Aho-Corasick
automaton scans each text once, regardless of the keyword count.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sheets use this character to separate keywords, so no keyword can contain it.
_WORD_DELIMITER = "|"


def join_delimited_words(words: Column | str) -> Column:
    """Join `words` into a delimited string for whole-word matching with `delimit_keyword`."""
    return F.concat_ws(_WORD_DELIMITER, F.lit(""), words, F.lit(""))


def delimit_keyword(keyword: str) -> str:
    """Wrap `keyword` in delimiters to match a whole word in `join_delimited_words` output."""
    return f"{_WORD_DELIMITER}{keyword}{_WORD_DELIMITER}"


class KeywordSearch:
    """Case-insensitive literal keyword search over one or more text columns.

    Takes one list of `(keyword, id)` pairs per column. IDs are integers and need not be unique.
    """

    def __init__(self, *keyword_lists: Iterable[tuple[str, int]]) -> None:
        self._automata = [_build_automaton(keywords) for keywords in keyword_lists]

    def in_columns(self, *texts: Column | str) -> Column:
        """Return the distinct IDs of the keywords matched in each row, in ascending order."""

        @F.arrow_udf("array<int>")
        def find_keywords(*batches: pa.Array) -> pa.Array:
            return self.in_batch(*batches)

        return find_keywords(*texts)

    def in_batch(self, *texts: pa.Array) -> pa.ListArray:
        """Run the `in_columns` search directly on Arrow arrays, for use inside a task."""
        matches = [set() for _ in range(len(texts[0]))]
        for automaton, batch in zip(self._automata, texts):
            if len(automaton) == 0:
                continue
            for row_matches, text in zip(
                matches, batch.fill_null("").to_numpy(zero_copy_only=False)
            ):
                for _, keyword_ids in automaton.iter(text.lower()):
                    row_matches.update(keyword_ids)
        return pa.array(
            [sorted(row_matches) for row_matches in matches], pa.list_(pa.int32())
        )

    def describe_batch(self, descriptions: pa.Array, *texts: pa.Array) -> pa.ListArray:
        """Run `in_batch` and replace each ID with the entry at that index of `descriptions`."""
        matches = self.in_batch(*texts)
        return pa.ListArray.from_arrays(
            matches.offsets, descriptions.take(matches.values)
        )


def _build_automaton(keywords: Iterable[tuple[str, int]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword, keyword_id in keywords:
        lowered = keyword.lower()
        automaton.add_word(lowered, (*automaton.get(lowered, ()), keyword_id))
    automaton.make_automaton()
    return automaton
