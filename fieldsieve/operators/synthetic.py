"""Synthetic labelled field records, for training before annotated data is available.

Every random choice is derived from a hash of the seed, label, record number and a per-attribute
salt. Any number of records can therefore be generated in parallel, with identical results on any
cluster.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal, map_literal
from fieldsieve.functions.text import null_to_empty

SYNTHETIC_KEYS = ["seed", "label", "record_no"]
BLOCKS_PER_TASK = 4

# Maps each text column of a record to the template column holding its candidate values.
POOL_COLUMNS = {
    "table_name": "table_names",
    "table_comment": "table_comments",
    "column_name": "column_names",
    "column_comment": "column_comments",
    "data_type": "data_types",
    "business_context": "business_contexts",
}

# Each placeholder in a value template is replaced by one random character from its charset.
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "+": "123456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789ABCDEF",
    "~": "山水云风花草木石春夏秋冬东南西北晨星河海",
}

# Templates for each value family. Where the format allows, they use reserved or unassigned ranges:
# example domains, documentation addresses, and unused region and issuer codes.
VALUE_TEMPLATES = {
    "mobile_phone": ["154########", "13#****####"],
    "email": ["??????@example.com", "????.?????@????.example"],
    "id_number": ["99####19##0+1#####", "99####********####"],
    "bank_card": ["00##############", "00##********####"],
    "ip_address": ["192.0.2.+#", "198.51.100.1##", "203.0.113.+"],
    "url": ["https://?????.example/????", "www.example.com/??????"],
    "date": ["202#-0+-1#", "19+#/+/1#"],
    "datetime": ["202#-0+-1# 1#:3#:0#"],
    "amount": ["+#.##", "+###.##", "+##"],
    "social_credit_code": ["9199####^^#^####^#"],
    "mac_address": ["02:%%:%%:%%:%%:%%"],
    "secret_token": ["sk-example-%%%%%%%%%%", "token_example_??????"],
    "location": ["lat=+#.####,lng=1##.####"],
    "han_text": ["~~", "~~~", "~~~~~~~~"],
    "digits": ["#", "####", "##########"],
    "letters": ["?????", "????????"],
}


def generate_fields(
    templates: DataFrame,
    records_per_label: int = 40,
    seeds: Sequence[int] = (42,),
    samples_per_record: int = 3,
) -> DataFrame:
    """Generate `records_per_label` records per seed and template, labelled by `broad_label`."""
    if records_per_label < 1 or samples_per_record < 1:
        raise ValueError("The numbers of records and of samples must be positive")
    replicated = _replicate_templates(templates, records_per_label, seeds)
    return replicated.select(
        *SYNTHETIC_KEYS, *_random_field_columns(samples_per_record)
    )


@cache
def _random_field_columns(samples_per_record: int) -> list[Column]:
    def hash_record(*salts: Column | str) -> Column:
        return F.xxhash64(*SYNTHETIC_KEYS, *map(F.lit, salts))

    def generate_sample(sample_no: Column) -> Column:
        family = _random_element(
            F.col("value_families"), hash_record("family", sample_no)
        )
        return generate_synthetic_value(family, hash_record("value", sample_no))

    def generate_flag(name: str, one_in: int) -> Column:
        return F.coalesce(
            F.col(name).cast("boolean"), F.pmod(hash_record(name), one_in) == 0
        ).alias(name)

    return [
        *(
            null_to_empty(_random_element(F.col(pool), hash_record(name))).alias(name)
            for name, pool in POOL_COLUMNS.items()
        ),
        F.transform(
            F.sequence(F.lit(1), F.lit(samples_per_record)), generate_sample
        ).alias("sample_values"),
        generate_flag("nullable", one_in=2),
        F.lit(False).alias("is_primary_key"),
        generate_flag("is_unique", one_in=3),
    ]


def _replicate_templates(
    templates: DataFrame, count: int, seeds: Sequence[int]
) -> DataFrame:
    """Replicate each template per seed and record number, partitioned by blocks of numbers."""
    num_partitions = templates.sparkSession.sparkContext.defaultParallelism
    max_record_no = F.lit(count).cast("long")
    block_size = math.ceil(count / (num_partitions * BLOCKS_PER_TASK))
    record_numbers = F.sequence(
        "first", F.least(F.col("first") + block_size - 1, max_record_no)
    )
    return (
        templates.withColumnRenamed("broad_label", "label")
        .withColumn("seed", F.explode(array_literal(list(seeds), "bigint")))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_record_no, F.lit(block_size)))
        )
        .repartition(num_partitions, "seed", "label", "first")
        .withColumn("record_no", F.explode(record_numbers))
    )


def generate_synthetic_value(family: Column, seed: Column) -> Column:
    """Generate a value of `family`, determined by `seed`. Unknown families use `letters`."""
    templates = map_literal(VALUE_TEMPLATES, "array<string>")
    charsets = map_literal(
        {char: list(PLACEHOLDER_CHARSETS[char]) for char in PLACEHOLDER_CHARSETS},
        "array<string>",
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        return F.coalesce(
            _random_element(charsets[char], F.xxhash64(seed, position)), char
        )

    template = _random_element(
        F.coalesce(templates[family], templates["letters"]), seed
    )
    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _random_element(pool: Column, hash_value: Column) -> Column:
    return F.get(
        pool, F.pmod(hash_value, F.greatest(F.size(pool), F.lit(1))).cast("int")
    )
