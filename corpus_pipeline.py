"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last returns input rows unmodified,
including any extra columns. All stages accept empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldsieve.llm.decontamination import drop_contaminated
from fieldsieve.llm.mixing import TemperatureMixture, mix_sources
from fieldsieve.llm.quality import resample_by_quality
from fieldsieve.llm.sharding import shuffle_into_shards, write_shards
from fieldsieve.llm.simhash import drop_near_duplicates
from fieldsieve.llm.tables import store
from fieldsieve.queries.dataset import Dataset
from fieldsieve.session import build_session


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by similarity to those labelled as high quality.

    The sample size is the number of high-quality documents estimated from the labels. Null and
    empty texts rank between high and low quality. Duplicate rows are kept or dropped together.
    """
    return resample_by_quality(docs, Dataset(spark, sf_dir).table("labels")).kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight sources by the square root of their size, downsampling only as much as needed.

    Documents without a source are treated as a separate source. Duplicate rows are all counted.
    """
    return mix_sources(docs, TemperatureMixture(temperature=2.0)).kept


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a `shard` and a `slot`, overwriting existing columns with those names."""
    return shuffle_into_shards(docs, shards=8)


STAGES = [
    ("quality", select_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_sources),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).spread("documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one directory per shard."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(SparkSession.getActiveSession() or build_session(), args.tables),
        args.output,
    )


if __name__ == "__main__":
    main()
