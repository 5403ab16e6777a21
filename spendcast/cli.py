"""Command-line interface with one subcommand per job.

An input is read as a Parquet path if it contains a slash or a dot, and as a warehouse table otherwise.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spendcast.columns import SPLIT
from spendcast.functions.names import named
from spendcast.models.auto import DEFAULT_BUDGET_SECONDS, DEFAULT_TRIALS
from spendcast.models.families import MODEL_FAMILIES, Candidate
from spendcast.models.named import ModelChoice
from spendcast.models.store import ModelStore
from spendcast.models.tasks import OBJECTIVES, TASKS
from spendcast.models.tuning import TuningSettings
from spendcast.operators.backtest import prediction_errors
from spendcast.operators.events import SHOP_EVENTS, EventSpec
from spendcast.operators.feature_tables import SCORING_TABLES, TABLE_KINDS
from spendcast.operators.training_rows import with_split_from
from spendcast.plans import (
    evaluation,
    features,
    ingest,
    maintenance,
    new_customers,
    retail,
    retraining,
    scoring,
    studies,
    tables,
    training,
)
from spendcast.session import build_session
from spendcast.settings import Settings
from spendcast.sources import schemas
from spendcast.sources.order_csv import read_order_files
from spendcast.sources.regions import read_region_lookup
from spendcast.sources.synthetic import synthetic_transactions
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming import customers, daily_checks
from spendcast.streaming import ingest as stream_ingest
from spendcast.streaming.arrivals import read_parquet_stream

Argument = tuple[str, dict[str, Any]]
# Streaming jobs write these tables per micro-batch, so they need readers that resolve the current state.
_STREAM_TABLE_READERS = {
    daily_checks.DAILY_CHECKS: daily_checks.read_daily_checks,
    customers.NEW_CUSTOMERS: customers.read_new_customers,
    customers.CURRENT_FEATURES: customers.read_scoring_features,
    customers.REALIZED_VALUE: customers.read_realized_value,
}


@dataclass
class Run:
    """The Spark session, parsed options and lazily loaded resources available to a command."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse specified by ``--namespace`` and ``--location``."""
        return Warehouse(self.spark, self.options.namespace, self.options.location)

    @property
    def given_settings(self) -> Settings | None:
        """The settings loaded from ``--settings``, or None if the option is not set."""
        return (
            Settings.load(self.spark, self.options.settings)
            if self.options.settings
            else None
        )

    @cached_property
    def settings(self) -> Settings:
        """The settings from ``--settings``, falling back to the training table's, then to the defaults."""
        return (
            self.given_settings
            or features.load_training_settings(self.warehouse)
            or Settings()
        )

    @cached_property
    def source(self) -> DataFrame:
        """The command's main input."""
        return self.read(self.options.input)

    @property
    def regions(self) -> DataFrame:
        """The region lookup table loaded from ``--regions``."""
        return read_region_lookup(self.spark, self.options.regions)

    @property
    def event_spec(self) -> EventSpec:
        """The event spec loaded from ``--spec``, or the default spec."""
        return (
            EventSpec.load(self.spark, self.options.spec)
            if self.options.spec
            else SHOP_EVENTS
        )

    def read(self, source: str) -> DataFrame:
        """Read a warehouse table or a Parquet path."""
        if source in _STREAM_TABLE_READERS:
            return _STREAM_TABLE_READERS[source](self.warehouse)
        is_path = "/" in source or "." in source
        return (
            self.spark.read.parquet(source) if is_path else self.warehouse.read(source)
        )

    def arriving(self, default_schema: str) -> DataFrame:
        """Read the input directory as a stream, using ``default_schema`` unless ``--schema`` is set."""
        return read_parquet_stream(
            self.spark, self.options.input, self.options.schema or default_schema
        )


Command = Callable[[Run], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[Argument]]] = {}


def _argument(name: str, help_text: str, **kwargs: Any) -> Argument:
    return name, {"help": help_text, **kwargs}


def _register_command(*arguments: Argument) -> Callable[[Command], Command]:
    """Register a function as the subcommand of the same name, with its docstring as the help text."""

    def register(command: Command) -> Command:
        COMMANDS[command.__name__.replace("_", "-")] = (command, arguments)
        return command

    return register


INPUT_ARG = _argument("input", "a warehouse table or a path")
SETTINGS_ARG = _argument("--settings", "JSON or YAML file of column roles and windows")
REGIONS_ARG = _argument(
    "--regions", "JSON file that maps area codes to regions", required=True
)
SPEC_ARG = _argument(
    "--spec", "JSON or YAML file that says what to take from each event"
)
MODEL_ID_ARG = _argument("--model-id", "a saved model; by default the active one")
ARRIVAL_COLUMN_ARG = _argument(
    "--arrival-column", "when each row was loaded", default="loaded_at"
)
BUDGET_ARG = _argument(
    "--budget", "seconds to train", type=float, default=DEFAULT_BUDGET_SECONDS
)
TRIALS_ARG = _argument(
    "--trials", "how many models to try at most", type=int, default=DEFAULT_TRIALS
)
MODE_ARG = _argument(
    "--mode", "value or chance of return", choices=TASKS, default="regression"
)
SEARCH_ARG = _argument(
    "--search", "JSON or YAML file of search settings", required=True
)
STREAM_ARGS = (
    _argument("input", "the folder in which Parquet files arrive"),
    _argument(
        "--schema", "the files' columns, if they are not those of the standard table"
    ),
    _argument("--interval", "such as '5 minutes'; without it, stop after catching up"),
)


@_register_command(_argument("--rows", "how many", type=int, default=100_000))
def synthesize(ctx: Run) -> DataFrame:
    """Write a synthetic transaction log for trying out the other commands."""
    transactions = synthetic_transactions(ctx.spark, ctx.options.rows)
    return ctx.warehouse.replace(tables.SYNTHETIC_TRANSACTIONS, transactions)


@_register_command(
    INPUT_ARG,
    SETTINGS_ARG,
    _argument("--append", "keep the stored rows", action="store_true"),
)
def load_transactions(ctx: Run) -> DataFrame:
    """Load a transaction log into the warehouse with standard column names."""
    return ingest.load_transactions(
        ctx.source, ctx.settings, ctx.warehouse, ctx.options.append
    )


@_register_command(_argument("input", "a CSV file or a folder of them"))
def load_orders(ctx: Run) -> DataFrame:
    """Parse CSV order files using their headers and quarantine malformed lines."""
    return ingest.load_orders(
        read_order_files(ctx.spark, ctx.options.input), ctx.warehouse
    )


@_register_command(INPUT_ARG, REGIONS_ARG)
def prepare_orders(ctx: Run) -> DataFrame:
    """Clean raw orders, add their regions and store them."""
    return ingest.store_prepared_orders(ctx.source, ctx.regions, ctx.warehouse)


@_register_command(INPUT_ARG, SPEC_ARG)
def flatten_events(ctx: Run) -> DataFrame:
    """Flatten nested web events into a transaction table."""
    return ingest.store_flat_events(ctx.source, ctx.warehouse, ctx.event_spec)


@_register_command(
    _argument("destination", "the table to replace"),
    _argument("--statement", "a SQL query"),
    _argument("--file", "a file with a SQL query; it wins over --statement"),
)
def sql(ctx: Run) -> DataFrame:
    """Overwrite a table with the result of a SQL query."""
    options = ctx.options
    return ingest.sql_to_table(
        ctx.warehouse, options.destination, options.statement, options.file
    )


@_register_command(INPUT_ARG, SETTINGS_ARG)
def check(ctx: Run) -> DataFrame:
    """Summarize a transaction log and fail if it has too little data or history."""
    return features.run_data_checks(ctx.source, ctx.settings, ctx.warehouse).summary


@_register_command(
    INPUT_ARG,
    SETTINGS_ARG,
    _argument("--kind", "which table", choices=TABLE_KINDS, required=True),
)
def build_features(ctx: Run) -> DataFrame:
    """Rebuild the training or scoring feature table."""
    return features.write_feature_table(
        ctx.source, ctx.settings, ctx.warehouse, ctx.options.kind
    )


@_register_command(INPUT_ARG, REGIONS_ARG)
def build_first_orders(ctx: Run) -> DataFrame:
    """Rebuild the training and scoring tables from each customer's first purchase in the raw orders."""
    retail.first_order_scoring_table(ctx.source, ctx.warehouse)
    return retail.first_order_training_table(
        ctx.source, ctx.regions, ctx.warehouse
    ).table


@_register_command(
    INPUT_ARG,
    SETTINGS_ARG,
    ARRIVAL_COLUMN_ARG,
    _argument("--since", "when the last refresh ran", required=True),
)
def refresh(ctx: Run) -> DataFrame:
    """Build a daily training table, or merge new and late-arriving transactions into it."""
    new_transactions = ctx.source.filter(
        named(ctx.options.arrival_column) >= ctx.options.since
    )
    return maintenance.refresh_training_table(
        ctx.source, new_transactions, ctx.settings, ctx.warehouse
    )


@_register_command(
    INPUT_ARG,
    SETTINGS_ARG,
    ARRIVAL_COLUMN_ARG,
    _argument("dates", "yyyy-MM-dd", nargs="+", type=date.fromisoformat),
)
def backfill(ctx: Run) -> DataFrame:
    """Backfill scoring tables for past dates, using only the rows loaded as of each date."""
    return maintenance.backfill_scoring_tables(
        ctx.source,
        ctx.settings,
        ctx.warehouse,
        ctx.options.dates,
        ctx.options.arrival_column,
    )


@_register_command(
    INPUT_ARG,
    SETTINGS_ARG,
    BUDGET_ARG,
    TRIALS_ARG,
    MODE_ARG,
    _argument("--objective", "how to choose the winner", choices=OBJECTIVES),
    _argument(
        "--family",
        "try only this family; may be repeated",
        choices=MODEL_FAMILIES,
        action="append",
    ),
    _argument("--split-column", "the column that holds the splits", default=SPLIT),
)
def train(ctx: Run) -> DataFrame:
    """Search model families and hyperparameters, and activate the best model for its task."""
    options = ctx.options
    training_df = with_split_from(ctx.source, options.split_column)
    candidates = [Candidate(family) for family in options.family or ()]
    return training.train_model(
        training_df,
        ctx.warehouse,
        ctx.given_settings,
        options.mode,
        options.objective,
        options.budget,
        candidates,
        options.trials,
    ).report


@_register_command(
    INPUT_ARG,
    SETTINGS_ARG,
    _argument("--model", "JSON or YAML file that names a model", required=True),
)
def train_named(ctx: Run) -> DataFrame:
    """Fit the specified model on selected features and activate it for its task."""
    model_spec = ModelChoice.load(ctx.spark, ctx.options.model)
    return training.train_named_model(
        ctx.source, ctx.warehouse, model_spec, ctx.given_settings
    ).report


@_register_command(INPUT_ARG, SETTINGS_ARG, SEARCH_ARG)
def tune(ctx: Run) -> DataFrame:
    """Run or resume a hyperparameter search, and activate the best model for its task."""
    return training.tune_from_file(
        ctx.source, ctx.warehouse, ctx.options.search, ctx.given_settings
    ).report


@_register_command(INPUT_ARG, SETTINGS_ARG)
def train_two_stage(ctx: Run) -> DataFrame:
    """Train a two-stage model (return probability, then spend) and make it the active value model."""
    training.train_two_stage(ctx.source, ctx.warehouse, ctx.given_settings)
    return ctx.warehouse.read(tables.STAGE_REPORTS)


@_register_command(_argument("model_id", "a saved model"))
def activate(ctx: Run) -> None:
    """Set a saved model as the active model for its task."""
    ModelStore.of(ctx.warehouse).activate(ctx.options.model_id)


@_register_command(
    INPUT_ARG,
    MODEL_ID_ARG,
    _argument("--bins", "prediction bins", type=int, default=10),
)
def evaluate(ctx: Run) -> DataFrame:
    """Evaluate a model on a training table's test split and log the result."""
    return evaluation.evaluate_model(
        ctx.source, ctx.warehouse, ctx.options.model_id, ctx.options.bins
    )


@_register_command(
    INPUT_ARG,
    MODEL_ID_ARG,
    _argument(
        "--rounded", "round predictions instead of clipping them", action="store_true"
    ),
    _argument("--run-id", "name the run, so that a retry replaces its rows"),
)
def score(ctx: Run) -> DataFrame:
    """Score a feature table and write the results to a prediction log."""
    score_fn = scoring.score_rounded if ctx.options.rounded else scoring.batch_score
    return score_fn(ctx.source, ctx.warehouse, ctx.options.model_id, ctx.options.run_id)


@_register_command(
    INPUT_ARG,
    MODEL_ID_ARG,
    MODE_ARG,
    _argument(
        "--kind", "whom to score", choices=SCORING_TABLES, default="score_latest"
    ),
    _argument(
        "--force", "run again even if the day has been scored", action="store_true"
    ),
)
def daily(ctx: Run) -> DataFrame:
    """Validate a transaction log, build current features according to the model card, and score them."""
    options = ctx.options
    return scoring.daily_scoring_run(
        ctx.source,
        ctx.warehouse,
        options.kind,
        options.force,
        options.mode,
        options.model_id,
    )


@_register_command(
    INPUT_ARG,
    _argument("--run-id", "name the delivery, so that a retry replaces its rows"),
)
def load_predictions(ctx: Run) -> DataFrame:
    """Load a scoring service's output into the batch log and merge it into the current predictions."""
    scoring.load_service_predictions(ctx.source, ctx.warehouse, ctx.options.run_id)
    return scoring.merge_current_predictions(ctx.source, ctx.warehouse)


@_register_command(INPUT_ARG, SETTINGS_ARG)
def backtest(ctx: Run) -> DataFrame:
    """Store the errors of logged predictions whose lookahead periods have ended in the transaction log."""
    predictions = ctx.warehouse.read(tables.PREDICTIONS).distinct()
    errors = prediction_errors(predictions, ctx.source, ctx.settings)
    return ctx.warehouse.replace(tables.BACKTEST_ERRORS, errors)


@_register_command(INPUT_ARG, SETTINGS_ARG, BUDGET_ARG)
def value_new_customers(ctx: Run) -> DataFrame:
    """Predict the value of new customers from a transaction log."""
    budget = ctx.options.budget
    return new_customers.run_new_customer_pipeline(
        ctx.source, ctx.settings, ctx.warehouse, budget
    )


@_register_command(INPUT_ARG, REGIONS_ARG, TRIALS_ARG)
def value_first_orders(ctx: Run) -> DataFrame:
    """Use raw orders to predict each customer's spend after their first order."""
    return retail.first_orders_to_predictions(
        ctx.source, ctx.regions, ctx.warehouse, max_trials=ctx.options.trials
    )


@_register_command(INPUT_ARG, SETTINGS_ARG, SEARCH_ARG)
def tune_and_score(ctx: Run) -> DataFrame:
    """Tune a value model on a transaction log and run its first scheduled scoring job."""
    tuning_settings = TuningSettings.load(ctx.spark, ctx.options.search)
    return studies.tune_and_score(
        ctx.source, ctx.settings, tuning_settings, ctx.warehouse
    )


@_register_command(INPUT_ARG, SETTINGS_ARG, TRIALS_ARG)
def propensity(ctx: Run) -> DataFrame:
    """Predict each active visitor's purchase propensity from nested web events."""
    return studies.events_to_propensity(
        ctx.source, ctx.settings, ctx.warehouse, ctx.options.trials
    )


@_register_command(INPUT_ARG, SETTINGS_ARG)
def retrain_monthly(ctx: Run) -> DataFrame:
    """Simulate monthly retraining of a linear first-purchase model and log each month's metrics."""
    return retraining.retrain_monthly(ctx.source, ctx.settings, ctx.warehouse)


@_register_command(_argument("input", "a CSV file or a folder of them"), REGIONS_ARG)
def retail_study(ctx: Run) -> DataFrame:
    """Train and backtest a model from CSV order files."""
    parsed_orders = read_order_files(ctx.spark, ctx.options.input)
    return retail.orders_to_backtest(parsed_orders, ctx.regions, ctx.warehouse)


@_register_command(*STREAM_ARGS, SPEC_ARG)
def stream_events(ctx: Run) -> None:
    """Flatten a stream of web events."""
    events = ctx.arriving(schemas.WEB_EVENTS)
    interval = ctx.options.interval
    stream_ingest.start_web_events_stream(
        events, ctx.warehouse, ctx.event_spec, interval
    ).awaitTermination()


@_register_command(*STREAM_ARGS, REGIONS_ARG)
def stream_orders(ctx: Run) -> None:
    """Clean a stream of orders."""
    orders = ctx.arriving(schemas.RETAIL_ORDERS)
    interval = ctx.options.interval
    stream_ingest.start_orders_stream(
        orders, ctx.regions, ctx.warehouse, interval
    ).awaitTermination()


@_register_command(*STREAM_ARGS, MODEL_ID_ARG)
def stream_scores(ctx: Run) -> None:
    """Score a stream of feature rows."""
    features_df = ctx.arriving(schemas.SCORING_WINDOWS)
    interval = ctx.options.interval
    stream_ingest.start_scoring_stream(
        features_df, ctx.warehouse, ctx.options.model_id, interval
    ).awaitTermination()


_LOG_CONSUMERS = {
    daily_checks.DAILY_CHECKS: daily_checks.follow_daily_checks,
    customers.NEW_CUSTOMERS: customers.follow_new_customers,
    customers.CURRENT_FEATURES: customers.follow_scoring_features,
}


@_register_command(
    *STREAM_ARGS,
    SETTINGS_ARG,
    _argument("--table", "what to keep", choices=_LOG_CONSUMERS, required=True),
)
def stream_transactions(ctx: Run) -> None:
    """Update daily checks, new customers or current features from a transaction stream."""
    start_query = _LOG_CONSUMERS[ctx.options.table]
    transactions = ctx.arriving(schemas.TRANSACTION_LOG)
    start_query(
        transactions, ctx.settings, ctx.warehouse, ctx.options.interval
    ).awaitTermination()


@_register_command(
    *STREAM_ARGS,
    SETTINGS_ARG,
    _argument("--predictions", "a table or path", default=tables.PREDICTIONS),
)
def stream_spend(ctx: Run) -> None:
    """Track actual customer spend against a static set of predictions."""
    transactions = ctx.arriving(schemas.TRANSACTION_LOG)
    predictions = ctx.read(ctx.options.predictions)
    customers.follow_realized_value(
        transactions,
        predictions.distinct(),
        ctx.settings,
        ctx.warehouse,
        ctx.options.interval,
    ).awaitTermination()


@_register_command(INPUT_ARG)
def show(ctx: Run) -> DataFrame:
    """Print the first rows of a table."""
    return ctx.source


@_register_command(_argument("tables", "their names", nargs="+"))
def drop(ctx: Run) -> None:
    """Drop tables if they exist."""
    ctx.warehouse.drop(*ctx.options.tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendcast", description=__doc__)
    parser.add_argument(
        "--namespace", default="spendcast", help="the warehouse's catalog namespace"
    )
    parser.add_argument(
        "--location", help="the warehouse's folder, if its namespace is new"
    )
    parser.add_argument(
        "--show", type=int, default=5, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for arg_name, kwargs in arguments:
            subparser.add_argument(arg_name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. User input errors are reported as one line on stderr."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendcast").setLevel(logging.INFO)
    command, _ = COMMANDS[options.command]
    try:
        result = command(Run(build_session(f"spendcast {options.command}"), options))
    except (ValueError, LookupError, FileNotFoundError, AnalysisException) as error:
        reason = str(error).strip().partition("\n")[0]
        print(
            f"spendcast {options.command}: {type(error).__name__}: {reason}",
            file=sys.stderr,
        )
        return 1
    if result is not None and options.show > 0:
        result.show(options.show, truncate=60, vertical=len(result.columns) > 8)
    return 0
