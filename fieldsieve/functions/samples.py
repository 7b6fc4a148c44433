"""Parse a catalog row's sample values from the various formats that export tools produce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import bind_once, filter_non_empty
from fieldsieve.functions.json_text import parse_strict_json
from fieldsieve.functions.text import split_items, trimmed

# Sample separators, in order of precedence.
SAMPLE_SEPARATORS = ["||", "|", ";", "；"]


def parse_samples(sample_values: Column, sample_value: Column) -> Column:
    """Parse `sample_values` as a JSON array or delimited list, falling back to `sample_value`."""

    def parse_list(text: Column) -> Column:
        return F.coalesce(
            F.when(text == "", F.array(trimmed(sample_value))),
            F.when(text.startswith("["), parse_strict_json(text, "array<string>")),
            *(
                F.when(text.contains(sep), split_items(text, sep))
                for sep in SAMPLE_SEPARATORS
            ),
            F.array(text),
        )

    return coalesce_samples(
        filter_non_empty(bind_once(trimmed(sample_values), parse_list)), sample_value
    )


def coalesce_samples(samples: Column, sample_value: Column) -> Column:
    """Return `samples` if non-empty, else an array of the untrimmed `sample_value`, if any."""
    fallback = filter_non_empty(F.array(sample_value))
    return bind_once(
        samples, lambda items: F.when(F.size(items) > 0, items).otherwise(fallback)
    )
