"""Command-line interface with one subcommand per scheduled job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from lendmart.functions.dates import as_date
from lendmart.jobs import feature_refresh, label_runs, modelling
from lendmart.jobs.branch_refresh import refresh_from_branches
from lendmart.jobs.feature_refresh import (
    FEATURE_STORE,
    STAGES,
    FeatureMart,
    TableStatus,
)
from lendmart.jobs.incremental_refresh import IncrementalMart, apply_batch
from lendmart.jobs.label_runs import LabelMart
from lendmart.model.examples import opening_features
from lendmart.operators.profiling import profile
from lendmart.policy import LabelDefinition
from lendmart.session import local_session
from lendmart.sources.csv import read_csv, read_typed_csv
from lendmart.sources.feeds import FEEDS
from lendmart.sources.tables import ParquetTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit status 1 if the feature store should have been built but was skipped."""
    options = _build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(options.log_file)] if options.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("lendmart").setLevel(logging.INFO)
    spark = (
        local_session(options.cores)
        if options.cores
        else SparkSession.builder.getOrCreate()
    )
    return options.job(spark, options) or 0


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild bronze, silver and the feature store from the feeds' CSV sources."""
    statuses = feature_refresh.refresh(
        FeatureMart(spark, options.root),
        _source_paths(options),
        options.start_at,
        options.stop_after,
        options.multiline,
        options.every_click_date,
    )
    return _report_statuses(spark, statuses)


def _run_branch_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild all layers from folders of branch files whose headers vary."""
    return _report_statuses(
        spark,
        refresh_from_branches(FeatureMart(spark, options.root), _source_paths(options)),
    )


def _apply_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of new and late rows into an incrementally kept feature store."""
    paths = _source_paths(options)
    feed_dfs = {
        feed: read_csv(spark, paths[feed.name], options.multiline)
        for feed in FEEDS
        if feed.name in paths
    }
    apply_batch(IncrementalMart(spark, options.root), options.batch_id, feed_dfs)


def _build_labels(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take snapshot dates from the ledger's CSV source through bronze and silver to the label store."""
    ledger_df = read_csv(spark, options.loan_ledger, options.multiline)
    label_runs.run_label_pipeline(
        LabelMart(spark, options.root),
        ledger_df,
        _label_definition(options),
        options.dates,
    )


def _build_branch_labels(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the labels of all dates from a folder of branch ledger files whose headers vary."""
    label_runs.run_branch_files(
        LabelMart(spark, options.root), options.folder, _label_definition(options)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the labels of all dates that no earlier backfill has completed."""
    ledger_df = read_csv(spark, options.loan_ledger, options.multiline)
    label_runs.backfill(
        LabelMart(spark, options.root),
        ledger_df,
        _label_definition(options),
        options.before,
    )


def _check_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and test the baseline model on the stored features and labels, and warn of leakage."""
    marts = FeatureMart(spark, options.root), LabelMart(spark, options.root)
    _show(modelling.check_model(*marts, _label_definition(options)))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the baseline model on the stored features and labels, and store it."""
    marts = FeatureMart(spark, options.root), LabelMart(spark, options.root)
    model = modelling.train(
        modelling.load_training_set(*marts, _label_definition(options))
    )
    modelling.save_model(model, _model_table(spark, options, "coefficients"))


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score every loan in the feature store with the stored model."""
    features_df = opening_features(
        FeatureMart(spark, options.root).table(FEATURE_STORE).read()
    )
    modelling.score_loans(
        features_df,
        _model_table(spark, options, "coefficients"),
        _model_table(spark, options, "scores"),
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the type, missing values, statistics and cardinality of every column of a CSV source."""
    _show(profile(read_typed_csv(spark, options.source, options.multiline)))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet feeds, and store its result or print the first rows."""
    result_df = options.query(spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _source_paths(options: argparse.Namespace) -> dict[str, str]:
    return {feed.name: path for feed in FEEDS if (path := getattr(options, feed.name))}


def _label_definition(options: argparse.Namespace) -> LabelDefinition:
    return LabelDefinition(options.dpd, options.mob)


def _model_table(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> ParquetTable:
    return modelling.model_table(spark, options.root, _label_definition(options), name)


def _show(report_df: DataFrame) -> None:
    report_df.show(n=10_000, truncate=False)


def _report_statuses(spark: SparkSession, statuses: Sequence[TableStatus]) -> int:
    _show(feature_refresh.status_report(spark, statuses))
    return int(
        any(
            table.table_name == FEATURE_STORE and table.status == "skipped"
            for table in statuses
        )
    )


def _parse_date_arg(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, name = text.partition(".")
    try:
        query = getattr(import_module(f"lendmart.queries.{module}"), name)
        if "data_dir" in signature(query).parameters and isfunction(query):
            return query
    except (ModuleNotFoundError, AttributeError, TypeError):
        pass
    raise argparse.ArgumentTypeError(f"{text!r} is no query in lendmart.queries")


def _build_parser() -> argparse.ArgumentParser:
    root, feeds, ledger, csv, label = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    root.add_argument(
        "--root", required=True, help="folder under which the tables are stored"
    )
    for feed in FEEDS:
        feeds.add_argument(
            f"--{feed.name.replace('_', '-')}",
            metavar="PATH",
            help="CSV file or folder",
        )
    ledger.add_argument(
        "--loan-ledger", metavar="PATH", required=True, help="CSV file or folder"
    )
    csv.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    label.add_argument(
        "--dpd", type=int, required=True, help="days past due that make a default"
    )
    label.add_argument(
        "--mob",
        type=int,
        required=True,
        help="month on book in which a loan is labelled",
    )

    parser = argparse.ArgumentParser(
        prog="lendmart", description="Features, labels and models for loan defaults."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, instead of as spark-submit says"
    )
    parser.add_argument("--log-file", help="append the log to this file too")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    refresh = add_command("refresh", _run_refresh, root, feeds, csv)
    refresh.add_argument(
        "--start-at", choices=STAGES, default=STAGES[0], help="first stage to run"
    )
    refresh.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    refresh.add_argument(
        "--every-click-date",
        action="store_true",
        help="take clicks up on all their dates",
    )
    add_command("refresh-branches", _run_branch_refresh, root, feeds)
    batch = add_command("apply-batch", _apply_batch, root, feeds, csv)
    batch.add_argument(
        "--batch-id",
        type=int,
        required=True,
        help="a number that rises from batch to batch",
    )
    labels = add_command("labels", _build_labels, root, ledger, csv, label)
    labels.add_argument("dates", type=_parse_date_arg, nargs="+", metavar="yyyy-MM-dd")
    add_command("label-branches", _build_branch_labels, root, label).add_argument(
        "folder", help="folder of CSV files"
    )
    backfill = add_command("backfill", _backfill, root, ledger, csv, label)
    backfill.add_argument(
        "--before",
        type=_parse_date_arg,
        default=date.max,
        metavar="yyyy-MM-dd",
        help="stop at this date",
    )
    add_command("check-model", _check_model, root, label)
    add_command("train", _train, root, label)
    add_command("score", _score, root, label)
    add_command("profile", _profile, csv).add_argument(
        "source", help="CSV file or folder"
    )
    query = add_command("query", _query)
    query.add_argument(
        "query",
        type=_resolve_query,
        help="module and name, such as portfolio.portfolio_at_risk",
    )
    query.add_argument(
        "--data-dir", required=True, help="folder with one Parquet table per feed"
    )
    query.add_argument("--output", help="a new folder to store the whole result in")
    query.add_argument(
        "--rows", type=int, default=100, help="how many rows to print otherwise"
    )
    return parser
