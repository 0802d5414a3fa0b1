"""Run the jobs from the command line: ``python -m tillcast <command>``, or through ``spark-submit``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.models.demand import EncodedModel, read_model
from tillcast.models.forecast import MonthlyForecaster
from tillcast.models.settings import (
    EMBEDDING_SETTINGS,
    ENCODED_SETTINGS,
    TrainingSettings,
)
from tillcast.plans import modelling
from tillcast.plans.appending import append_delivery
from tillcast.plans.forecast_scoring import evaluate_forecasts
from tillcast.plans.incremental import (
    CategoryRollupStore,
    MonthlyBaseStore,
    NetSalesLedger,
)
from tillcast.plans.loading import build_database, load_feed, load_inferred
from tillcast.plans.maintenance import (
    delete_with_cascade,
    preview_cascade,
    purge_incomplete_sales,
    upsert_items,
)
from tillcast.plans.net_reports import publish_net_reports
from tillcast.plans.processing import process_delivery
from tillcast.queries import (
    audits,
    cleaning,
    features,
    loading,
    maintenance,
    models,
    net_sales,
    rollups,
    statistics,
    streams,
)
from tillcast.rules import DEFAULT_RULES, RetailRules
from tillcast.schemas import CATEGORIES, FEEDS, ITEMS, MONTH, SHOPS
from tillcast.session import build_session, create_local_dataframe
from tillcast.sources import filesystem
from tillcast.sources.database import Database
from tillcast.sources.inference import infer_feed_schemas
from tillcast.sources.outputs import publish_parquet
from tillcast.sources.retail_data import RetailData
from tillcast.sources.versioned import CommitLog
from tillcast.streaming.aggregates import ItemEncodingStream, ShopRevenueStream
from tillcast.streaming.ingest import CleanSalesStream, SalesFileIngest
from tillcast.streaming.monitoring import ModelErrorStream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

ARGUMENT_HELP = {
    "csv_folder": "folder with the delivered CSV files",
    "clean_csv_folder": "folder of clean-sales CSV files, from the process command or another tool",
    "forecast_folder": "folder of monthly forecasts as CSV files, from any forecaster",
    "database": "name of the database",
    "tables": "a snapshot folder, or db:NAME for a database",
    "output": "folder for the results",
    "store": "folder of the stored table",
    "inbox": "folder in which files arrive",
    "model": "the model folder that a training command writes",
}

QUERY_MODULES = (
    loading,
    maintenance,
    net_sales,
    cleaning,
    rollups,
    statistics,
    audits,
    features,
    models,
    streams,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.run(build_session(args.master), args)
    if result is not None:
        result.show(args.show)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``tillcast.queries``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillcast",
        description="Retail sales loading, reporting and demand modelling.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--rules",
        metavar="JSON_FILE",
        help="business rules that differ from the defaults",
    )
    parser.add_argument(
        "--database-folder",
        help="where the database lies; by default in the Spark warehouse",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional, help=ARGUMENT_HELP[positional])
        return subparser

    build = add_command("build-database", _build_database, "csv_folder", "database")
    load = add_command("load", _load, "csv_folder", "database")
    load.add_argument("feed", choices=[feed.name for feed in FEEDS])
    add_command("append", _append, "csv_folder", "database")
    add_command("infer-schemas", _infer_schemas, "csv_folder")
    add_command("load-inferred", _load_inferred, "csv_folder", "output")
    add_command("upsert-items", _upsert_items, "csv_folder", "database")
    add_command("purge", _purge, "database")
    delete = add_command("delete", _delete, "database")
    for flag, feed in (
        ("--categories", CATEGORIES),
        ("--shops", SHOPS),
        ("--items", ITEMS),
    ):
        delete.add_argument(flag, dest=feed.name, type=int, nargs="+", metavar="ID")
    delete.add_argument(
        "--dry-run",
        action="store_true",
        help="only count what each table and month would lose",
    )
    add_command("publish-reports", _publish_reports, "database", "output")
    process = add_command("process", _process, "csv_folder", "output")
    process.add_argument(
        "--lookups", help="folder with glossary.parquet and gazetteer.parquet"
    )
    for loader in (build, load, process):
        loader.add_argument(
            "--allow-missing",
            action="store_true",
            help="take a feed without files as empty",
        )

    for name, handler in (
        ("train-encoded", _train_encoded),
        ("train-embedding", _train_embedding),
    ):
        train = add_command(name, handler, "clean_csv_folder", "output")
        train.add_argument("--epochs", type=int)
        train.add_argument(
            "--shards",
            type=int,
            help="parts that train side by side; by default by training rows",
        )
    score = add_command("score-pairs", _score_pairs, "model", "tables", "output")
    score.add_argument(
        "--month", type=int, choices=range(1, 13), required=True, help="calendar month"
    )
    month_help = "yyyy-mm; by default the rules' end_month"
    add_command("forecast", _forecast, "tables", "output").add_argument(
        "--month", type=_month, help=month_help
    )
    backtest = add_command("backtest", _backtest, "tables")
    backtest.add_argument(
        "--end-month",
        type=_month,
        help=f"the month after those to test, as {month_help}",
    )
    backtest.add_argument(
        "--by-basis",
        action="store_true",
        help="a row for each kind of history behind a pair",
    )
    add_command("monthly-table", _monthly_table, "tables", "output")
    evaluate = add_command(
        "evaluate-forecasts", _evaluate_forecasts, "forecast_folder", "tables", "output"
    )
    evaluate.add_argument(
        "--month", type=_month, help="yyyy-mm of the files whose paths name no month"
    )

    add_command("merge-delivery", _merge_delivery, "tables", "csv_folder", "store")
    backfill = add_command("backfill", _backfill, "tables", "store")
    backfill.add_argument(
        "--rewrite",
        type=int,
        nargs="+",
        metavar="MONTH",
        help="replace only these month numbers",
    )
    add_command("restate", _restate, "tables", "store")
    add_command("superseded", _superseded, "store")

    for stream in (
        add_command("stream-ingest", _stream_ingest, "inbox", "output"),
        add_command("stream-clean", _stream_clean, "inbox", "tables", "output"),
        add_command(
            "stream-shop-revenue", _stream_shop_revenue, "inbox", "tables", "output"
        ),
        add_command(
            "stream-item-encodings", _stream_item_encodings, "inbox", "tables", "output"
        ),
        add_command(
            "stream-model-error",
            _stream_model_error,
            "inbox",
            "tables",
            "model",
            "output",
        ),
    ):
        stream.add_argument(
            "--interval",
            help='keep watching, e.g. "5 minutes"; by default stop when caught up',
        )

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("snapshot", help="folder with one <table>.parquet per table")
    query.add_argument("--output", help="also write the result there, as Parquet")
    return parser


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_training_settings(
    defaults: TrainingSettings, args: Namespace
) -> TrainingSettings:
    return replace(
        defaults, epochs=args.epochs or defaults.epochs, n_shards=args.shards
    )


def _rules(spark: SparkSession, args: Namespace) -> RetailRules:
    return (
        RetailRules.from_json(filesystem.read_text(spark, args.rules))
        if args.rules
        else DEFAULT_RULES
    )


def _open_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(spark, args.database, args.database_folder)


def _load_retail_data(spark: SparkSession, args: Namespace) -> RetailData:
    if args.tables.startswith("db:"):
        database = Database(
            spark, args.tables.removeprefix("db:"), args.database_folder
        )
        return RetailData(database.table, _rules(spark, args))
    return RetailData.from_snapshot(spark, args.tables, _rules(spark, args))


def _build_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop and rebuild the database from the five CSV feeds."""
    return build_database(
        _open_database(spark, args), args.csv_folder, args.allow_missing
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one table from its CSV feed."""
    feed = next(feed for feed in FEEDS if feed.name == args.feed)
    return load_feed(
        _open_database(spark, args), args.csv_folder, feed, args.allow_missing
    )


def _append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a new delivery to the database."""
    return append_delivery(_open_database(spark, args), args.csv_folder)


def _load_inferred(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV feeds into typed tables using schema inference."""
    feeds = load_inferred(spark, args.csv_folder, args.output)
    counts = [
        (name, feed.rows.count(), feed.rejected.count()) for name, feed in feeds.items()
    ]
    return create_local_dataframe(
        spark, counts, "feed string, rows_stored bigint, lines_rejected bigint"
    )


def _infer_schemas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the column names and types of the CSV files in a folder."""
    return infer_feed_schemas(spark, args.csv_folder).orderBy("feed", "field_no")


def _upsert_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert delivered items into the item catalog."""
    return (
        upsert_items(_open_database(spark, args), args.csv_folder)
        .groupBy("outcome")
        .count()
    )


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete stored sales with a missing price or count."""
    return purge_incomplete_sales(_open_database(spark, args))


def _delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete categories, shops or items, cascading to all dependent rows."""
    conditions = {
        feed.name: col(feed.primary_key).isin(ids)
        for feed in FEEDS
        if (ids := getattr(args, feed.name, None))
    }
    if args.dry_run:
        return preview_cascade(_open_database(spark, args), conditions).orderBy(
            "table_name", MONTH
        )
    return (
        delete_with_cascade(_open_database(spark, args), conditions)
        .groupBy("table_name")
        .count()
    )


def _publish_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Purge incomplete sales and write the four monthly net revenue reports."""
    return publish_net_reports(_open_database(spark, args), args.output)["total"]


def _process(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process CSV files into clean sales, dashboard tables and stationarity results."""
    folders = args.csv_folder, args.output, args.lookups
    return process_delivery(spark, *folders, _rules(spark, args), args.allow_missing)[
        "monthly_total"
    ]


def _train_encoded(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the network on target-encoded shops and items."""
    settings = _build_training_settings(ENCODED_SETTINGS, args)
    return modelling.train_encoded_model(
        spark, args.clean_csv_folder, args.output, settings
    )


def _train_embedding(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the network with shop and item embeddings."""
    settings = _build_training_settings(EMBEDDING_SETTINGS, args)
    return modelling.train_embedding_model(
        spark, args.clean_csv_folder, args.output, settings
    )


def _score_pairs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict units per selling day for each shop-item pair with a trained model."""
    scored = modelling.score_pairs(
        read_model(spark, args.model), _load_retail_data(spark, args), args.month
    )
    predictions = scored.select(
        "pair_id", "shop_id", "item_id", "expected_units", "predicted_units"
    )
    return publish_parquet(predictions, f"{args.output}/scored_pairs")


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast one month's total units for each shop-item pair."""
    return modelling.publish_forecast(
        _load_retail_data(spark, args), args.output, args.month
    )


def _backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest the forecast against actual sales for each of three past months."""
    forecaster = MonthlyForecaster(_load_retail_data(spark, args))
    return forecaster.backtest(end_month=args.end_month, by_basis=args.by_basis)


def _monthly_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the monthly feature table for forecast training, validation and scoring."""
    return (
        modelling.publish_monthly_table(_load_retail_data(spark, args), args.output)
        .groupBy("split")
        .count()
    )


def _evaluate_forecasts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate forecast files and evaluate them against actual sales."""
    return evaluate_forecasts(
        args.forecast_folder, _load_retail_data(spark, args), args.output, args.month
    )


def _merge_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new sales files into the stored net report, initializing it from the tables if needed."""
    ledger = NetSalesLedger(spark, args.store)
    ledger.start_from(_load_retail_data(spark, args).sales)
    ledger.apply_delivery(args.csv_folder)
    return ledger.report()


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing months in the monthly base table."""
    store = MonthlyBaseStore(spark, args.store)
    data = _load_retail_data(spark, args)
    if args.rewrite:
        store.rewrite(data, args.rewrite)
    else:
        store.backfill(data)
    return store.summary()


def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the monthly category rollup, or restate the existing one using the current catalog."""
    store = CategoryRollupStore(spark, args.store)
    data = _load_retail_data(spark, args)
    if store.table.exists:
        return store.restate(data)
    store.rebuild(data)
    return store.table.read()


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded folders of a table or database, which can be deleted."""
    print(*CommitLog(spark, args.store).superseded(), sep="\n")


def _stream_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest sales CSV files as they arrive."""
    return SalesFileIngest(spark, args.inbox, args.output).run(args.interval)


def _stream_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean sales records as they arrive."""
    return CleanSalesStream(
        spark, args.inbox, args.output, _load_retail_data(spark, args)
    ).run(args.interval)


def _stream_shop_revenue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update net revenue per month and shop."""
    job = ShopRevenueStream(
        spark, args.inbox, args.output, _load_retail_data(spark, args)
    )
    return job.run(args.interval)


def _stream_item_encodings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the item target encodings."""
    job = ItemEncodingStream(
        spark, args.inbox, args.output, _load_retail_data(spark, args)
    )
    return job.run(args.interval)


def _stream_model_error(spark: SparkSession, args: Namespace) -> DataFrame:
    """Monitor a target-encoded model's error on incoming sales records."""
    model = EncodedModel.read(spark, args.model)
    job = ModelErrorStream(
        spark, args.inbox, args.output, _load_retail_data(spark, args), model
    )
    return job.run(args.interval)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a snapshot."""
    if args.rules:
        raise SystemExit(
            "The ready-made queries use the default rules; --rules does not apply to them"
        )
    result = discover_queries()[args.name](spark, args.snapshot)
    return publish_parquet(result, args.output) if args.output else result
