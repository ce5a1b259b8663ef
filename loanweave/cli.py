"""Command-line interface: `python -m loanweave COMMAND INPUT OUTPUT`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanweave.modelling.store import ReleaseError
from loanweave.modelling.trees import FULL_MODEL
from loanweave.modelling.validation import Budget
from loanweave.operators.thresholds import Costs
from loanweave.plans.datasets import storage, subsets
from loanweave.plans.end_to_end import run_to_decisions
from loanweave.plans.evaluation.decisions import calibrate_and_choose_thresholds
from loanweave.plans.exploration.report import explore_dataset
from loanweave.plans.features.matrix import store_features
from loanweave.plans.features.review import validate_features
from loanweave.plans.preparation.job import preprocess_stored
from loanweave.plans.scoring.explanations import shapley_attributions
from loanweave.plans.scoring.new_applicants import score_new_applicants
from loanweave.plans.scoring.predictions import (
    export_calibrated_predictions,
    stored_models,
)
from loanweave.plans.training.release import publish_baseline, publish_model
from loanweave.sources.tables import read_table
from loanweave.streaming import features, scores
from loanweave.streaming.arrivals import FileStreamSource

_PRINTED_ROWS = 300

_OPTIONS: dict[str, dict[str, Any]] = {
    "--fraction": {
        "type": float,
        "default": subsets.SAMPLE_FRACTION,
        "help": "share of applicants to draw",
    },
    "--keep-types": {
        "action": "store_true",
        "help": "store doubles and 64-bit integers instead of narrowing",
    },
    "--max-rounds": {
        "type": int,
        "default": Budget.max_rounds,
        "help": "most trees per model",
    },
    "--trials": {
        "type": int,
        "default": Budget.trials,
        "help": "trials of each parameter search",
    },
    "--default-cost": {
        "type": float,
        "default": Costs.missed_default,
        "help": "a missed default, in wrong refusals",
    },
    "--files-per-batch": {
        "type": int,
        "default": FileStreamSource.files_per_batch,
        "help": "most files in one batch",
    },
    "--poll": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--bureau": {"required": True, "help": "folder with the bureau table"},
    "--models": {"required": True, "help": "folder with the model_nodes table"},
    "--release": {
        "required": True,
        "help": "folder that the command train or publish wrote",
    },
    "--delivery": {
        "required": True,
        "help": "name of the delivery; each name is merged only once",
    },
}
_STREAMING_OPTIONS = ("--files-per-batch", "--poll")


@dataclass(frozen=True)
class _Command:
    summary: str
    run: Callable[[SparkSession, argparse.Namespace], object]
    options: Sequence[str] = ()
    prints_result: bool = False


def _make_path_handler(
    job: Callable[[SparkSession, str, str], object],
) -> Callable[..., object]:
    return lambda spark, args: job(spark, args.input, args.output)


def _run_sample(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return subsets.sample_related_tables(spark, args.input, args.output, args.fraction)


def _run_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return store_features(spark, args.input, args.output, narrow=not args.keep_types)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    budget = Budget(max_rounds=args.max_rounds, trials=args.trials)
    return publish_model(
        spark, args.input, args.output, budget, Costs(args.default_cost)
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_baseline(
        spark,
        args.input,
        args.output,
        Budget(args.max_rounds),
        Costs(args.default_cost),
    )


def _run_score_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return score_new_applicants(spark, args.release, args.input, args.output)


def _run_thresholds(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return calibrate_and_choose_thresholds(
        spark, args.input, args.output, Costs(args.default_cost)
    )


def _run_decide(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_to_decisions(
        spark,
        args.input,
        args.output,
        Budget(args.max_rounds),
        Costs(args.default_cost),
    )


def _build_stream_source(args: argparse.Namespace) -> FileStreamSource:
    return FileStreamSource(args.input, args.files_per_batch, args.poll)


def _run_stream_payments(
    spark: SparkSession, args: argparse.Namespace
) -> StreamingQuery:
    return features.stream_installment_features(
        spark, _build_stream_source(args), args.output
    )


def _run_stream_arrears(
    spark: SparkSession, args: argparse.Namespace
) -> StreamingQuery:
    bureau_df = read_table(spark, args.bureau, "bureau")
    return features.stream_bureau_balance_features(
        spark, _build_stream_source(args), args.output, bureau_df
    )


def _run_stream_scores(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    model = stored_models(spark, args.models)[FULL_MODEL]
    return scores.stream_score_applications(
        spark, _build_stream_source(args), args.output, model
    )


def _run_merge_cards(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    statements_df = read_table(spark, args.input, "credit_card_balance")
    return features.merge_card_statements(statements_df, args.output, args.delivery)


_COMMANDS = {
    "load": _Command(
        "convert raw CSV files to typed Parquet",
        _make_path_handler(storage.load_dataset),
        prints_result=True,
    ),
    "narrow": _Command(
        "store the raw tables in their narrowest types",
        _make_path_handler(storage.narrow_column_types),
    ),
    "sample": _Command(
        "draw applicants together with their history", _run_sample, ["--fraction"]
    ),
    "cohort": _Command(
        "cut all history down to the new applicants",
        _make_path_handler(subsets.cohort_history_extract),
    ),
    "explore": _Command(
        "profile the raw tables",
        _make_path_handler(explore_dataset),
        prints_result=True,
    ),
    "features": _Command(
        "build train_featured and test_featured", _run_features, ["--keep-types"]
    ),
    "check-features": _Command(
        "review the engineered features",
        _make_path_handler(validate_features),
        prints_result=True,
    ),
    "preprocess": _Command(
        "clean the featured tables into model input",
        _make_path_handler(preprocess_stored),
    ),
    "train": _Command(
        "tune, train and publish a model",
        _run_train,
        ["--max-rounds", "--trials", "--default-cost"],
    ),
    "publish": _Command(
        "publish an untuned model from raw tables",
        _run_publish,
        ["--max-rounds", "--default-cost"],
    ),
    "score-new": _Command(
        "decide on new raw tables with a published release",
        _run_score_new,
        ["--release"],
    ),
    "thresholds": _Command(
        "calibrate a backtest and choose thresholds",
        _run_thresholds,
        ["--default-cost"],
        True,
    ),
    "score": _Command(
        "score raw applications with imported models",
        _make_path_handler(export_calibrated_predictions),
    ),
    "explain": _Command(
        "store the attributions of the best stored model",
        _make_path_handler(shapley_attributions),
    ),
    "decide": _Command(
        "run or resume all stages up to decisions",
        _run_decide,
        ["--max-rounds", "--default-cost"],
    ),
    "stream-payments": _Command(
        "merge arriving payments into stored features",
        _run_stream_payments,
        _STREAMING_OPTIONS,
    ),
    "stream-arrears": _Command(
        "merge arriving bureau statuses likewise",
        _run_stream_arrears,
        [*_STREAMING_OPTIONS, "--bureau"],
    ),
    "stream-scores": _Command(
        "score arriving applications",
        _run_stream_scores,
        [*_STREAMING_OPTIONS, "--models"],
    ),
    "merge-cards": _Command(
        "merge a delivery of card statements", _run_merge_cards, ["--delivery"]
    ),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanweave", description="Loan-default analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        subparser.add_argument("input", help="folder to read")
        subparser.add_argument("output", help="folder to write")
        for option in command.options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line error if an input table is missing or the release is invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanweave").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"loanweave {args.command}")
        .config(map=dict(args.conf))
        .getOrCreate()
    )

    command = _COMMANDS[args.command]
    try:
        result = command.run(spark, args)
    except (FileNotFoundError, ReleaseError) as error:
        raise SystemExit(f"loanweave: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif command.prints_result:
        result.show(_PRINTED_ROWS, truncate=False)
