"""Command-line interface with one subcommand per job."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet import schemas
from broadsheet.errors import BroadsheetError, ConfigurationError
from broadsheet.files import list_names, require_disjoint_paths
from broadsheet.functions.scores import MIN_CONFIDENCE
from broadsheet.operators.catalog import label_catalog
from broadsheet.operators.feeds import accepted_deliveries, accepted_edits
from broadsheet.operators.paragraphs import DEFAULT_YEAR, CleaningConfig
from broadsheet.operators.splits import SeriesSplit
from broadsheet.plans import full_run, intake, reports, resumable, scoring, training
from broadsheet.plans.dataset import DatasetPaths, build_dataset
from broadsheet.plans.export import export_table
from broadsheet.plans.refresh import SCORES_FOLDER, ArchiveStore, ScoredStore
from broadsheet.queries import all_queries
from broadsheet.session import create_session
from broadsheet.sources.csv import write_csv
from broadsheet.sources.inputs import RawArchive, read_catalog, read_stop_words
from broadsheet.sources.keyed_table import list_obsolete_paths
from broadsheet.sources.model_table import load_model, load_stop_words
from broadsheet.sources.parquet import read_table
from broadsheet.streaming import issues, scores
from broadsheet.streaming.runner import StreamTarget, read_parquet_stream

_LIVE_REPORTS = {
    "votes": scores.ISSUE_VOTES,
    "series": scores.SERIES_STANDINGS,
    "accuracy": scores.DAILY_ACCURACY,
}


def _parse_year(text: str) -> int | None:
    return None if text == "all" else int(text)


def _path_option(description: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": description}


def _choice_option(choices: Iterable[str]) -> dict:
    return {
        "required": True,
        "choices": sorted(choices),
        "metavar": "NAME",
        "help": "%(choices)s",
    }


def _flag_option(description: str) -> dict:
    return {"action": "store_true", "help": description}


_OPTIONS = {
    "issues": _path_option("Parquet table of raw issues"),
    "catalog": _path_option("catalog as CSV with a header, or a .parquet table"),
    "date-column": {
        "help": "column with the day of print, if it isn't the DATE issue_date"
    },
    "stop-words": {"metavar": "PATH", "help": "one word per line, or a .parquet table"},
    "no-stop-words": _flag_option("remove no stop words"),
    "year": {
        "type": _parse_year,
        "default": DEFAULT_YEAR,
        "help": "year to keep, or 'all'",
    },
    "one-label-per-series": _flag_option("resolve series that the catalog lists twice"),
    "stop-words-any-case": _flag_option("also remove capitalized stop words"),
    "drop-blank": _flag_option("drop paragraphs of which no phrase is left"),
    "train-share": {
        "type": float,
        "default": SeriesSplit.train_share,
        "help": "share of the series",
    },
    "seed": {"type": int, "default": SeriesSplit.seed, "help": "seed of the split"},
    "idf-from-train": _flag_option("count document frequencies in the train set only"),
    "penalty": {"type": float, "default": 0.0, "help": "strength of the L2 penalty"},
    "dataset": _path_option("folder of the dataset"),
    "paragraphs": _path_option("Parquet table of cleaned paragraphs"),
    "model": _path_option("stored model"),
    "scored-by": {
        "metavar": "PATH",
        "help": "model whose scores the store keeps current too",
    },
    "classifier": _path_option("folder of a logistic regression saved by MLlib"),
    "master": _path_option("master table, as the dataset command writes it"),
    "table": _path_option("stored table"),
    "predictions": _path_option("Parquet table of scored paragraphs"),
    "labels": _path_option("series labels, as the dataset command writes them"),
    "output": _path_option("folder for the results"),
    "compress": _flag_option("compress the CSV files with Zstandard"),
    "top-k": {"type": int, "default": 10, "help": "number of most partisan paragraphs"},
    "min-confidence": {
        "type": float,
        "default": MIN_CONFIDENCE,
        "help": "least probability",
    },
    "until": {
        "choices": list(resumable.STAGES),
        "default": "votes",
        "help": "last stage to run",
    },
    "name": _choice_option(all_queries()),
    "data-dir": _path_option("folder that holds each table as <name>.parquet"),
    "lines": _path_option("Parquet table of raw catalog lines"),
    "deliveries": _path_option("Parquet feed of delivered issues"),
    "edits": _path_option("Parquet feed of catalog corrections"),
    "quarantine": _path_option("folder for the rows that can't be used"),
    "store": _path_option("folder of the updatable store"),
    "report": _choice_option(_LIVE_REPORTS),
    "arrivals": _path_option("folder in which Parquet files land"),
    "progress": _path_option("folder for the stream's offsets and state"),
    "interval": {
        "help": "time between batches; without it, the job ends once it has caught up"
    },
}

_ISSUE_OPTIONS = ("issues", "date-column")
_ARCHIVE_OPTIONS = (*_ISSUE_OPTIONS, "catalog")
_TEXT_OPTIONS = ("stop-words", "no-stop-words", "stop-words-any-case", "drop-blank")
_CLEANING_OPTIONS = (*_TEXT_OPTIONS, "year", "one-label-per-series")
_SPLIT_OPTIONS = ("train-share", "seed")
_STREAM_OPTIONS = ("arrivals", "output", "progress", "interval")


def _archive_from_args(args: Namespace) -> RawArchive:
    return RawArchive(args.issues, args.catalog, args.date_column)


def _stop_words(spark: SparkSession, args: Namespace) -> frozenset[str] | DataFrame:
    if args.stop_words:
        return read_stop_words(spark, args.stop_words)
    if args.no_stop_words:
        return frozenset()
    if model_path := getattr(args, "model", None) or getattr(args, "scored_by", None):
        return load_stop_words(spark, model_path)
    raise ConfigurationError(
        "Name a stop list with --stop-words, or pass --no-stop-words."
    )


def _cleaning(spark: SparkSession, args: Namespace) -> CleaningConfig:
    return CleaningConfig(
        stop_words=_stop_words(spark, args),
        year=getattr(args, "year", None),
        one_label_per_series=getattr(args, "one_label_per_series", False),
        stop_words_any_case=args.stop_words_any_case,
        drop_blank=args.drop_blank,
    )


def _open_store(spark: SparkSession, args: Namespace) -> ArchiveStore | ScoredStore:
    if args.scored_by:
        return ScoredStore(spark, args.store, _cleaning(spark, args), args.scored_by)
    if list_names(spark, f"{args.store}/{SCORES_FOLDER}"):
        raise ConfigurationError(f"{args.store} keeps scores, so it needs --scored-by.")
    return ArchiveStore(spark, args.store, _cleaning(spark, args))


def _open_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> tuple[DataFrame, StreamTarget]:
    require_disjoint_paths(spark, [args.arrivals], [args.output, args.progress])
    target = StreamTarget(args.output, args.progress, args.interval)
    return read_parquet_stream(spark, args.arrivals, schema), target


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Run dataset, train, issue-report and series-report in order."""
    config = _cleaning(spark, args)
    split = SeriesSplit(args.train_share, args.seed)
    full_run.archive_to_leanings(
        spark, _archive_from_args(args), args.output, config, split, args.penalty
    )


def _build_dataset(spark: SparkSession, args: Namespace) -> None:
    """Build the master table and its train and test sets."""
    output = DatasetPaths.under(args.output)
    split = SeriesSplit(args.train_share, args.seed)
    build_dataset(
        spark,
        _archive_from_args(args),
        output,
        _cleaning(spark, args),
        split,
        args.idf_from_train,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the classifier, score the master table and evaluate the scores."""
    dataset_paths = DatasetPaths.under(args.dataset)
    training.train_and_evaluate(
        spark, dataset_paths, args.model, args.predictions, args.output, args.penalty
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score cleaned paragraphs with a stored model."""
    require_disjoint_paths(spark, [args.paragraphs], [args.predictions])
    paragraphs = read_table(spark, args.paragraphs, schemas.PARAGRAPHS)
    training.write_predictions(paragraphs, args.model, args.predictions)


def _score_issues(spark: SparkSession, args: Namespace) -> None:
    """Clean and score every raw issue, catalogued or not, with a stored model."""
    paths = args.issues, args.model, args.predictions
    scoring.score_issues(spark, *paths, _cleaning(spark, args), args.date_column)


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Score a predictions table again with a stored model, keeping the old scores."""
    scoring.rescore(spark, args.predictions, args.model, args.output)


def _score_vectors(spark: SparkSession, args: Namespace) -> None:
    """Score the vectors of a master table with a classifier that MLlib saved."""
    scoring.score_vectors(spark, args.classifier, args.master, args.predictions)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a stored Parquet table as CSV, with its words and vectors."""
    export_table(spark, args.table, args.output, args.compress)


def _write_issue_report(spark: SparkSession, args: Namespace) -> None:
    """Write the most partisan paragraphs, the mistakes and each issue's vote."""
    reports.issue_report(
        spark,
        args.predictions,
        args.labels,
        args.output,
        args.top_k,
        args.min_confidence,
    )


def _write_series_report(spark: SparkSession, args: Namespace) -> None:
    """Write each publication's exemplar and score distribution."""
    reports.series_report(spark, args.predictions, args.output)


def _score_archive(spark: SparkSession, args: Namespace) -> None:
    """Go from raw issues to votes with a stored model, resuming where an earlier run stopped."""
    config = _cleaning(spark, args)
    resumable.score_archive(
        spark, _archive_from_args(args), args.model, args.output, config, args.until
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made analyses and write its result as CSV."""
    require_disjoint_paths(spark, [args.data_dir], [args.output])
    write_csv(all_queries()[args.name](spark, args.data_dir), args.output)


def _ingest_catalog_lines(spark: SparkSession, args: Namespace) -> None:
    """Parse raw catalog lines and quarantine the malformed ones."""
    intake.take_catalog_lines(spark, args.lines, args.output, args.quarantine)


def _ingest_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Validate delivered issues and quarantine the faulty ones."""
    intake.take_deliveries(spark, args.deliveries, args.output, args.quarantine)


def _create_store(spark: SparkSession, args: Namespace) -> None:
    """Store issues, catalog and master paragraphs so that feeds can update them."""
    _open_store(spark, args).create(_archive_from_args(args))


def _update_store(spark: SparkSession, args: Namespace) -> None:
    """Apply deliveries and catalog corrections to a store."""
    deliveries = accepted_deliveries(
        read_table(spark, args.deliveries, schemas.DELIVERIES)
    )
    edits = accepted_edits(read_table(spark, args.edits, schemas.CATALOG_EDITS))
    _open_store(spark, args).update(deliveries, edits)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List what an updatable table no longer reads, for an expiry job to delete."""
    for path in list_obsolete_paths(spark, args.table):
        print(path)


def _stream_paragraphs(spark: SparkSession, args: Namespace) -> None:
    """Label and clean issues as they arrive."""
    labels = label_catalog(read_catalog(spark, args.catalog))
    config = _cleaning(spark, args)
    stream_df, target = _open_stream(spark, args, schemas.ISSUES)
    issues.append_paragraphs(stream_df, target, labels, config).awaitTermination()


def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score issues with a stored model as they arrive."""
    model = load_model(spark, args.model)
    config = _cleaning(spark, args)
    stream_df, target = _open_stream(spark, args, schemas.ISSUES)
    issues.append_issue_scores(stream_df, target, model, config).awaitTermination()


def _stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Keep the newest version of every delivered issue."""
    issues.merge_deliveries(
        *_open_stream(spark, args, schemas.DELIVERIES)
    ).awaitTermination()


def _stream_report(spark: SparkSession, args: Namespace) -> None:
    """Keep a report current as scored paragraphs arrive."""
    stream_df, target = _open_stream(spark, args, schemas.TIMED_PREDICTIONS)
    _LIVE_REPORTS[args.report].start(stream_df, target).awaitTermination()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "run-all": (
        _run_all,
        [*_ARCHIVE_OPTIONS, "output", *_CLEANING_OPTIONS, *_SPLIT_OPTIONS, "penalty"],
    ),
    "dataset": (
        _build_dataset,
        [
            *_ARCHIVE_OPTIONS,
            "output",
            *_CLEANING_OPTIONS,
            *_SPLIT_OPTIONS,
            "idf-from-train",
        ],
    ),
    "train": (_train, ["dataset", "model", "predictions", "output", "penalty"]),
    "score": (_score, ["paragraphs", "model", "predictions"]),
    "score-issues": (
        _score_issues,
        [*_ISSUE_OPTIONS, "model", "predictions", *_TEXT_OPTIONS],
    ),
    "rescore": (_rescore, ["predictions", "model", "output"]),
    "score-vectors": (_score_vectors, ["classifier", "master", "predictions"]),
    "export": (_export, ["table", "output", "compress"]),
    "issue-report": (
        _write_issue_report,
        ["predictions", "labels", "output", "top-k", "min-confidence"],
    ),
    "series-report": (_write_series_report, ["predictions", "output"]),
    "score-archive": (
        _score_archive,
        [*_ARCHIVE_OPTIONS, "model", "output", *_CLEANING_OPTIONS, "until"],
    ),
    "query": (_run_query, ["name", "data-dir", "output"]),
    "take-catalog-lines": (_ingest_catalog_lines, ["lines", "output", "quarantine"]),
    "take-deliveries": (_ingest_deliveries, ["deliveries", "output", "quarantine"]),
    "create-store": (
        _create_store,
        [*_ARCHIVE_OPTIONS, "store", "scored-by", *_CLEANING_OPTIONS],
    ),
    "update-store": (
        _update_store,
        ["deliveries", "edits", "store", "scored-by", *_CLEANING_OPTIONS],
    ),
    "superseded": (_list_superseded, ["table"]),
    "stream-paragraphs": (
        _stream_paragraphs,
        [*_STREAM_OPTIONS, "catalog", *_CLEANING_OPTIONS],
    ),
    "stream-scores": (_stream_scores, [*_STREAM_OPTIONS, "model", *_TEXT_OPTIONS]),
    "stream-deliveries": (_stream_deliveries, _STREAM_OPTIONS),
    "stream-report": (_stream_report, ["report", *_STREAM_OPTIONS]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "broadsheet", description="Find the leaning of newspapers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        args.job(create_session(f"broadsheet {args.command}"), args)
    except BroadsheetError as error:
        print(f"broadsheet {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
