"""Command-line interface for fieldsieve jobs.

An input is a CSV, JSON, JSON Lines or Parquet file or folder, or `table:NAME` for a catalog table.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve import defaults
from fieldsieve.operators.bayes import summarize_labels
from fieldsieve.operators.splitting import SPLIT_SEED, DEFAULT_TEST_FRACTION
from fieldsieve.operators.summaries import summarize_levels
from fieldsieve.plans import analysis, catalog, evaluation, learning_curves, training
from fieldsieve.plans.advising import LiveAdvisor, ServiceDown
from fieldsieve.plans.learning_curves import StoppingRule, SyntheticSchedule
from fieldsieve.session import build_session
from fieldsieve.sources.chat import PROTOCOLS, ChatService

Command = Callable[[SparkSession, Namespace], DataFrame]
MAX_DISPLAY_ROWS = 50


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on labelled fields and save it."""
    model = training.train_model(
        spark, args.input, args.model, args.label_column, dictionary=args.dictionary
    )
    return summarize_labels(model)


def learn_dictionary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a Chinese word segmentation dictionary from field comments, for --dictionary."""
    return training.build_dictionary(spark, args.input, args.output)


def train_synthetic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on synthetic fields generated from templates."""
    model = learning_curves.train_on_templates(
        spark,
        args.input,
        args.model,
        args.records,
        args.seed,
        args.samples,
        args.export_records,
    )
    return summarize_labels(model)


def train_until_target(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on increasingly large synthetic datasets until validation accuracy meets the target."""
    stopping_rule = StoppingRule(args.target, args.max_rounds, args.interval)
    options = {name: getattr(args, name) for name in vars(SyntheticSchedule())}
    schedule = SyntheticSchedule(**options)
    return learning_curves.train_on_growing_synthetic_sets(
        spark, args.input, args.model, stopping_rule, schedule
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict field categories using only a saved model and write the predictions."""
    predictions = training.predict_categories(
        spark, args.input, args.model, args.output, args.top_k
    )
    return predictions.groupBy("predicted_category").count()


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a classifier on held-out fields, applying boosts if a label sheet is given."""
    options = {
        "test_size": args.test_size,
        "seed": args.seed,
        "dictionary": args.dictionary,
    }
    return evaluation.evaluate(
        spark, args.input, args.output, args.labels, args.label_column, **options
    )


def analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify and grade a field catalog and write the reports."""
    graded = analysis.analyze_catalog(
        spark,
        args.input,
        _build_grading_setup(spark, args),
        args.output,
        args.grader,
        _build_advisor(args),
        args.bom,
    )
    return summarize_levels(graded).orderBy("level")


def analyze_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyze a folder or table of uploaded field catalogs, quarantining invalid uploads."""
    summary = analysis.analyze_uploads(
        spark,
        args.input,
        _build_grading_setup(spark, args),
        args.output,
        args.grader,
        _build_advisor(args),
        args.bom,
    )
    field_count = F.sum("field_count").alias("field_count")
    return summary.groupBy("status").agg(
        F.count("*").alias("upload_count"), field_count
    )


def analyze_scans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyze catalog fields using all of their scanned cell values."""
    graded = analysis.analyze_scans(
        spark, args.input, args.cells, _build_grading_setup(spark, args), args.output
    )
    return summarize_levels(graded).orderBy("level")


def analyze_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyze the columns of source tables with a full scan."""
    graded = analysis.analyze_tables(
        spark, dict(args.tables), _build_grading_setup(spark, args), args.output
    )
    return summarize_levels(graded).orderBy("level")


def harvest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a field catalog from source tables."""
    fields = catalog.build_catalog(spark, dict(args.tables), args.output)
    return fields.groupBy("table_name").count()


def export_defaults(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the packaged label sheet, rule sheet and examples to a folder for editing."""
    return spark.createDataFrame(
        zip(defaults.export(spark, args.input)), "written string"
    )


def _build_grading_setup(spark: SparkSession, args: Namespace) -> analysis.GradingSetup:
    sources = (
        args.model or f"{args.output}/model",
        args.labels,
        args.rules,
        args.examples,
    )
    if args.labels:
        config = analysis.GradingSetup(*sources)
    else:
        config = analysis.GradingSetup.with_defaults(spark, *sources)
    return replace(config, retrain=args.retrain, dictionary=args.dictionary)


def _build_advisor(args: Namespace) -> analysis.Advisor | None:
    if not args.chat_url:
        return args.replies
    if not (args.chat_model and args.replies):
        raise ValueError(
            "--chat-url needs --chat-model, and --replies as the folder for answers"
        )
    service = ChatService(
        args.chat_url, args.chat_model, args.chat_protocol, args.chat_key_variable
    )
    return LiveAdvisor(service, args.replies)


def _named_table(text: str) -> tuple[str, str]:
    name, source = text.split("=", 1)
    return name, source


def _add_command(
    subparsers, command: Command, *folder_options: str, tables: bool = False
) -> ArgumentParser:
    name = command.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=command.__doc__, description=command.__doc__
    )
    parser.set_defaults(command=command)
    if tables:
        parser.add_argument(
            "tables", nargs="+", type=_named_table, metavar="NAME=INPUT"
        )
    else:
        parser.add_argument("input")
    for option in folder_options:
        parser.add_argument(f"--{option}", required=True, help=f"the {option} folder")
    return parser


def _add_training_command(
    subparsers, command: Command, folder_option: str
) -> ArgumentParser:
    parser = _add_command(subparsers, command, folder_option)
    parser.add_argument("--label-column", help="by default label, or else label_id")
    parser.add_argument(
        "--dictionary", help="a table of words to cut Chinese comments into"
    )
    return parser


def _add_analysis_command(
    subparsers, command: Command, tables: bool = False
) -> ArgumentParser:
    parser = _add_command(subparsers, command, "output", tables=tables)
    parser.add_argument(
        "--model", help="the model folder; by default inside the output folder"
    )
    parser.add_argument(
        "--labels", help="the label sheet; without it the packaged defaults apply"
    )
    parser.add_argument(
        "--rules", help="the risk rule sheet; with --labels alone, no rule applies"
    )
    parser.add_argument(
        "--examples", help="labelled fields to train on if no model is saved"
    )
    parser.add_argument(
        "--retrain", action="store_true", help="train even if a model is saved"
    )
    parser.add_argument(
        "--dictionary", help="a table of words for a model that is trained now"
    )
    return parser


def _add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bom", action="store_true", help="mark CSV as UTF-8 for spreadsheets"
    )
    parser.add_argument("--grader", choices=analysis.GRADERS, default="rule")
    parser.add_argument(
        "--replies", help="the table of advisor replies, for the grader llm"
    )
    parser.add_argument(
        "--chat-url", help="ask this service for the replies that are missing"
    )
    parser.add_argument("--chat-model")
    parser.add_argument("--chat-protocol", choices=PROTOCOLS, default=PROTOCOLS[0])
    parser.add_argument("--chat-key-variable", default=ChatService.key_variable)


def build_parser() -> ArgumentParser:
    root_parser = ArgumentParser("fieldsieve", description=__doc__)
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    _add_training_command(subparsers, train, "model")
    _add_command(subparsers, learn_dictionary, "output")

    parser = _add_command(subparsers, train_synthetic, "model")
    parser.add_argument("--records", type=int, default=60, help="records per template")
    parser.add_argument(
        "--samples", type=int, default=3, help="sample values per record"
    )
    parser.add_argument("--seed", type=int, default=SPLIT_SEED)
    parser.add_argument("--export-records", action="store_true")

    parser = _add_command(subparsers, train_until_target, "model")
    for name, default in (vars(StoppingRule()) | vars(SyntheticSchedule())).items():
        is_list = isinstance(default, tuple)
        type_kwargs = (
            {"type": int, "nargs": "+"} if is_list else {"type": type(default)}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, **type_kwargs
        )

    parser = _add_command(subparsers, predict, "model", "output")
    parser.add_argument(
        "--top-k", type=int, default=0, help="0 takes the model's own setting"
    )

    parser = _add_training_command(subparsers, evaluate, "output")
    parser.add_argument("--labels", help="the label sheet")
    parser.add_argument(
        "--test-size",
        type=float,
        default=DEFAULT_TEST_FRACTION,
        help="a share or a count",
    )
    parser.add_argument("--seed", type=int, default=SPLIT_SEED)

    _add_report_options(_add_analysis_command(subparsers, analyze))
    _add_report_options(_add_analysis_command(subparsers, analyze_uploads))
    _add_analysis_command(subparsers, analyze_scans).add_argument(
        "--cells", required=True
    )
    _add_analysis_command(subparsers, analyze_tables, tables=True)
    _add_command(subparsers, harvest, "output", tables=True)
    _add_command(subparsers, export_defaults)
    return root_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its summary. Full results are written to files."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.command(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)
    except (ValueError, FileNotFoundError, FileExistsError, ServiceDown) as error:
        raise SystemExit(f"fieldsieve: {error}") from error
