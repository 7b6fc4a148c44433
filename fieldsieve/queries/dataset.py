"""Access the standard tables, each stored as a `NAME.parquet` file or directory."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldsieve.operators.analysis import Analyzer
from fieldsieve.operators.bayes import Model
from fieldsieve.operators.rules import apply_rules
from fieldsieve.plans.analysis import GradingSetup
from fieldsieve.plans.training import ensure_model
from fieldsieve.session import new_scratch_dir, get_shared_dir
from fieldsieve.sources.fields import clean_records, read_examples
from fieldsieve.sources.files import Location
from fieldsieve.sources.inputs import spread
from fieldsieve.sources.sheets import LabelCatalog, RuleSet
from fieldsieve.streaming.runtime import read_parquet_stream

WAREHOUSE_TABLES = [
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
]


@dataclass(frozen=True)
class Dataset:
    """Access to the tables in `folder`, and to the models trained on them."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table, partitioned across all cores for expensive per-row processing."""
        return spread(self.table(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        return spread(
            read_parquet_stream(self.spark, self.path(name), name), self.path(name)
        )

    def catalog(self) -> DataFrame:
        return self.spread("field_catalog")

    def records(self) -> DataFrame:
        return clean_records(self.catalog())

    def annotations(self) -> DataFrame:
        return self.spread("labeled_fields")

    def examples(self, label_column: str = "label_id") -> DataFrame:
        return read_examples(self.spark, self.annotations(), label_column)

    def cells(self) -> DataFrame:
        return self.spread("column_values")

    def warehouse(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    def labels(self) -> LabelCatalog:
        return LabelCatalog.read(self.spark, self.table("label_catalog"))

    def rule_book(self, include_disabled: bool = False) -> RuleSet:
        return RuleSet.read(self.spark, self.table("risk_rules"), include_disabled)

    def ruled_records(self) -> DataFrame:
        """Apply the risk rules to the field catalog, without using a model."""
        return apply_rules(self.records(), self.rule_book())

    def output_dir(self, purpose: str) -> str:
        return new_scratch_dir(self.spark, purpose)

    def model_dir(self, kind: str, table: str = "labeled_fields") -> str:
        """Return this application's model cache path, keyed on the table's path, size and mtime."""
        source = Location(self.spark, self.path(table))
        cache_key = f"{self.path(table)} {source.total_bytes()} {source.modified_at()}"
        digest = hashlib.sha256(cache_key.encode()).hexdigest()[:16]
        return f"{get_shared_dir(self.spark)}/{kind}-model-{digest}"

    def fine_model(self) -> Model:
        return ensure_model(
            self.spark, self.model_dir("fine"), self.path("labeled_fields")
        )

    def broad_model(self) -> Model:
        examples = self.path("labeled_fields")
        return ensure_model(
            self.spark, self.model_dir("broad"), examples, "broad_label"
        )

    def setup(self) -> GradingSetup:
        return GradingSetup(
            model_dir=self.model_dir("fine"),
            label_catalog=self.table("label_catalog"),
            risk_rules=self.table("risk_rules"),
            examples=self.path("labeled_fields"),
        )

    def analyzer(self) -> Analyzer:
        return self.setup().load(self.spark)

    def analysis(self) -> DataFrame:
        """Classify and grade the field catalog without writing a report."""
        return self.analyzer().analyze(self.records())
