"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import cleaning, features, ingest, reports, scoring, training
from shelfcast.jobs.full_run import RunFailed, RunOptions, require_success, run_all
from shelfcast.jobs.layout import OutputFolder
from shelfcast.jobs.panel_store import PanelStore
from shelfcast.jobs.sales_store import SalesStore
from shelfcast.models.training import TrainingSettings
from shelfcast.operators.features import get_recent_history
from shelfcast.operators.risk_views import Request
from shelfcast.plans.catalog import discover_queries
from shelfcast.schemas import FEATURES_SCHEMA, SchemaMismatch
from shelfcast.session import build_session
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.raw import read_raw, read_sources
from shelfcast.sources.tables import read_table, write_table
from shelfcast.streaming.landing import read_landing_stream
from shelfcast.streaming.sales import start_daily_sales
from shelfcast.streaming.stock import start_stock_positions, start_stockout_alerts

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_SWITCH = {"action": "store_true"}
_CLI_OPTIONS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
    "--raw": {"required": True, "help": "folder of the raw sources"},
    "--out": {"required": True, "type": OutputFolder, "help": "folder of all outputs"},
    "--csv": {"required": True, "help": "folder of the delivered CSV files"},
    "--landing": {"required": True, "help": "folder in which Parquet files land"},
    "--panel": {"required": True, "help": "path of the panel"},
    "--features": {"required": True, "help": "path of the feature table"},
    "--segments": {"required": True, "help": "path of the segment table"},
    "--model": {"required": True, "help": "path of the saved model"},
    "--reports": {"required": True, "help": "folder of the report tables"},
    "--skip-cleaning": {**_SWITCH, "help": "reuse the stored panel"},
    "--skip-features": {**_SWITCH, "help": "reuse the stored feature table"},
    "--stop-after": {"metavar": "STAGE", "help": "the last stage to run"},
    "--no-models": {**_SWITCH, "help": "end in the order plan that needs no model"},
    "--candidates": {
        "nargs": "+",
        "help": "the kinds of model to compare (default: all)",
    },
    "--demand-candidates": {"nargs": "+", "help": "the demand models to compare"},
    "--stockout-candidates": {"nargs": "+", "help": "the stock-out models to compare"},
    "--trees": {"type": int, "help": "size of the ensembles (default: 200 or 300)"},
    "--task-rows": {
        "type": int,
        "default": TrainingSettings.task_rows,
        "help": "train rows per task, up to 40 times as many if large (default: %(default)s)",
    },
    "--no-folds": {**_SWITCH, "help": "assess models on the holdout only"},
    "--single-line": {
        **_SWITCH,
        "help": "no value holds a line break, so files can be split",
    },
    "--initial": {
        **_SWITCH,
        "help": "the raw folder is the whole history, not a delivery",
    },
    "--interval": {
        "help": "keep running and look for files this often, e.g. '5 minutes'"
    },
    "--store": {"help": "one store only"},
    "--product": {"help": "one product only"},
    "--city": {"help": "one city only"},
    "--category": {"help": "one category only"},
    "--tier": {"help": "one risk tier only"},
}
_TRAINING_OPTIONS = ("--trees", "--no-folds", "--task-rows")
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand. A trailing '?' marks an option as not required."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _build_training_settings(
    args: Namespace, candidates: Sequence[str] | None
) -> TrainingSettings:
    return TrainingSettings(
        candidates,
        args.trees,
        cross_validate=not args.no_folds,
        task_rows=args.task_rows,
    )


@_register_command(
    "--raw?",
    "--out",
    "--skip-cleaning",
    "--skip-features",
    "--stop-after",
    "--no-models",
    "--demand-candidates",
    "--stockout-candidates",
    *_TRAINING_OPTIONS,
)
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the panel, features, segments, models and recommendations from the raw sources."""
    options = RunOptions(
        skip_cleaning=args.skip_cleaning,
        skip_features=args.skip_features,
        stop_after=args.stop_after,
        use_models=not args.no_models,
        demand=_build_training_settings(args, args.demand_candidates),
        stockout=_build_training_settings(args, args.stockout_candidates),
    )
    return require_success(run_all(spark, args.raw, args.out.root, options))


@_register_command("--csv", "--raw", "--single-line")
def load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the five CSV sources into typed raw tables and profile their columns."""
    return ingest.load_csv_sources(
        spark, args.csv, args.raw, multi_line=not args.single_line
    )


@_register_command("--raw", "--panel", "--reports")
def build_panel(spark: SparkSession, args: Namespace) -> None:
    """Write the daily store-by-product panel and its data-quality reports."""
    cleaning.store_panel(spark, args.raw, args.panel, args.reports)


@_register_command("--panel", "--features")
def build_features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table."""
    features.store_features(spark, args.panel, args.features)


@_register_command("--panel", "--segments")
def build_segments(spark: SparkSession, args: Namespace) -> None:
    """Write the ABC-XYZ segments."""
    features.store_segments(spark, args.panel, args.segments)


@_register_command("--panel", "--reports")
def business_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the six standard business analyses."""
    return reports.write_business_report(spark, args.panel, args.reports)


@_register_command("--panel", "--reports")
def significance_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the hypothesis test results for promotions and store types."""
    return reports.write_significance_report(spark, args.panel, args.reports)


@_register_command(
    "--features", "--model", "--reports", "--candidates", *_TRAINING_OPTIONS
)
def train_demand(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the demand models and save the best."""
    settings = _build_training_settings(args, args.candidates)
    return training.train_demand_model(
        spark, args.features, args.model, args.reports, settings
    )


@_register_command(
    "--features", "--model", "--reports", "--candidates", *_TRAINING_OPTIONS
)
def train_stockout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the stock-out models and save the best."""
    settings = _build_training_settings(args, args.candidates)
    return training.train_stockout_model(
        spark, args.features, args.model, args.reports, settings
    )


@_register_command("--out")
def recommend(spark: SparkSession, args: Namespace) -> None:
    """Write today's recommendations from the saved models."""
    scoring.store_recommendations(spark, args.out)


@_register_command("--raw", "--out")
def plan_orders(spark: SparkSession, args: Namespace) -> None:
    """Write today's orders from the saved models, net of the raw folder's open purchase orders."""
    sources = [
        read_raw(spark, args.raw, name) for name in ("purchase_orders", "products")
    ]
    scoring.store_daily_orders(spark, args.out, *sources)


@_register_command("--out")
def risk_report(spark: SparkSession, args: Namespace) -> None:
    """Write today's risk table, priority alerts and heatmap from the saved models."""
    scoring.store_risk_report(spark, args.out)


@_register_command("--out")
def explain_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the effect of promotions, weekends, festivals and holidays on today's series risk."""
    return scoring.explain_todays_risk(spark, args.out)


@_register_command("--out")
def error_report(spark: SparkSession, args: Namespace) -> None:
    """Write the errors of the saved demand model and the baseline, by segment and by day."""
    scoring.store_error_report(spark, args.out)


@_register_command("--out", "--city", "--tier", "--store", "--category")
def find(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the saved recommendations, filtered by city, risk tier, store or category."""
    risk_query = Request(args.city, args.tier, args.store, args.category)
    return scoring.find_recommendations(spark, args.out, risk_query)


@_register_command("--raw", "--out")
def what_if(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rescore today's recommendations under the raw folder's scenarios."""
    return scoring.rescore_what_if(
        spark, args.out, read_raw(spark, args.raw, "whatif_scenarios")
    )


@_register_command("--out")
def label_risk(spark: SparkSession, args: Namespace) -> None:
    """Write the stock-out probability and risk tier of every panel row."""
    scoring.store_risk_labels(spark, args.out)


@_register_command("--out", "--store", "--product")
def check_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the demand model's error and latest forecast per series."""
    return scoring.check_series(spark, args.out, args.store, args.product)


@_register_command("--out", "--store", "--product")
def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the last ten days of each series."""
    return get_recent_history(
        read_table(spark, args.out.features, FEATURES_SCHEMA), args.store, args.product
    )


@_register_command("--raw", "--out", "--initial")
def refresh_panel(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of new rows into the sales and panel tables."""
    panel_store = PanelStore(spark, args.out)
    sources = read_sources(spark, args.raw)
    if args.initial:
        panel_store.load(sources)
    else:
        log.info(
            "Inserted or updated %d panel rows", panel_store.refresh(sources).count()
        )


@_register_command("--raw", "--out")
def merge_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the raw folder's POS export lines into the stored sales and daily totals."""
    lines_df = read_raw(spark, args.raw, "pos_csv_lines")
    return SalesStore(spark, args.out.sales).merge_till_exports(lines_df)


@_register_command("--landing", "--out", "--interval")
def stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Update the stored sales and daily totals from the POS transaction stream."""
    transactions_df = read_landing_stream(spark, args.landing, "pos_transactions")
    checkpoint = f"{args.out.stream_checkpoints}/sales"
    start_daily_sales(
        transactions_df, args.out.sales, checkpoint, args.interval
    ).awaitTermination()


@_register_command("--landing", "--out", "--interval")
def stream_positions(spark: SparkSession, args: Namespace) -> None:
    """Update each series' stock position from the inventory stream."""
    inventory_df = read_landing_stream(spark, args.landing, "inventory")
    paths = args.out.stock_positions, f"{args.out.stream_checkpoints}/positions"
    start_stock_positions(inventory_df, *paths, args.interval).awaitTermination()


@_register_command("--landing", "--raw", "--out", "--interval")
def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert for every stock-out in the inventory stream."""
    inventory_df = read_landing_stream(spark, args.landing, "inventory")
    dimension_dfs = read_raw(spark, args.raw, "products"), read_raw(
        spark, args.raw, "stores"
    )
    paths = args.out.stockout_alerts, f"{args.out.stream_checkpoints}/alerts"
    start_stockout_alerts(
        inventory_df, *dimension_dfs, *paths, args.interval
    ).awaitTermination()


@_register_command("name", "--raw", "--trees")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query directly on the raw sources."""
    query_fn = discover_queries()[args.name]
    accepts_trees = "trees" in inspect.signature(query_fn).parameters
    return query_fn(spark, args.raw, **({"trees": args.trees} if accepts_trees else {}))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast", description="Demand and replenishment jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit)"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="store the whole result as Parquet"
    )
    parser.add_argument(
        "--save-csv", metavar="PATH", help="store the whole result as CSV"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    subcommands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subcommands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options:
            overrides = {"required": False} if option.endswith("?") else {}
            subparser.add_argument(
                option.rstrip("?"), **_CLI_OPTIONS[option.rstrip("?")] | overrides
            )
    return parser


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df = write_table(result_df, args.save)
    if args.save_csv:
        write_csv(result_df, args.save_csv)
    if not (args.save or args.save_csv):
        result_df.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query_fn)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = args.command(spark or build_session(args.master), args)
        if result_df is not None:
            _output_result(result_df, args)
    except (FileNotFoundError, FileExistsError, SchemaMismatch, RunFailed) as error:
        log.error("%s", error)
        return 1
    return 0
