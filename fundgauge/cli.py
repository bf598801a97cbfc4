"""Collect fund metrics, train the rating model and rate funds."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundgauge.functions.dates import DEFAULT_PERIOD
from fundgauge.model.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    RatingModel,
    feature_importance,
)
from fundgauge.operators.metrics import RECENT_ROWS, get_latest_metrics
from fundgauge.operators.ratings import get_latest_recommendations, format_report_lines
from fundgauge.plans import collection, prices, rating, setup, training, upkeep, weekly
from fundgauge.queries.catalog import QUERIES
from fundgauge.session import build_session
from fundgauge.sources.inputs import (
    get_input_path,
    read_input,
    read_inputs,
    stream_input,
)
from fundgauge.sources.price_files import read_price_files
from fundgauge.sources.universe import default_listings
from fundgauge.store import tables
from fundgauge.store.store import Store, estimate_bucket_count, utc_now
from fundgauge.streaming import metrics as metric_streams
from fundgauge.streaming import prices as price_streams
from fundgauge.streaming import ratings as rating_streams

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], DataFrame | None]

# Maps each streaming job name to its builder function and source tables.
STREAMS = {
    "bars": (price_streams.settle_bars, ["price_bars"]),
    "weekly-bars": (price_streams.roll_up_weeks, ["price_bars"]),
    "price-files": (price_streams.ingest_price_files, ["price_lines"]),
    "feed-health": (price_streams.watch_feed, ["price_fetches"]),
    "collect": (metric_streams.collect_continuously, ["price_bars"]),
    "metric-records": (metric_streams.upsert_metric_records, ["metric_updates"]),
    "labels": (metric_streams.maintain_labels, ["fund_metrics"]),
    "current-ratings": (rating_streams.serve_current_ratings, ["recommendations"]),
    "outcomes": (rating_streams.settle_outcomes, ["recommendations", "price_bars"]),
    "scores": (rating_streams.score_metric_records, ["metric_updates"]),
}

OPTIONS = {
    "--input": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--store": {"required": True, "help": "folder of the store"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the run date; default: that of the run time",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time that names the run; repeat it to resume a stopped run; default: now",
    },
    "--period": {
        "default": DEFAULT_PERIOD,
        "help": "prices to collect: 5d, 6mo, 2y, ytd or max",
    },
    "--trees": {
        "type": int,
        "default": DEFAULT_FOREST.trees,
        "help": "size of a new forest",
    },
    "--buckets": {
        "type": int,
        "help": "fund buckets of new tables; default: by the input's size",
    },
    "--import-from": {
        "help": "folder whose funds, metrics and recommendations are copied in"
    },
    "--default-funds": {
        "action": "store_true",
        "help": "register the fifteen default ETFs",
    },
    "--newest-rows": {
        "type": int,
        "help": "train on only this many of the newest labelled rows",
    },
    "--symbol": {"help": "one fund; default: all"},
    "--rows": {
        "type": int,
        "default": RECENT_ROWS,
        "help": "how many of the newest rows",
    },
    "--every": {
        "help": "poll at this interval, such as '1 minute'; default: catch up once"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "default": 50, "help": "rows of the result to print"},
    "symbol": {"help": "the fund's exact symbol"},
    "csv_folder": {"help": "folder of Symbol,Date,Open,High,Low,Close,Volume files"},
    "job": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "query", "help": ", ".join(QUERIES)},
}

_COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def _register_command(
    name: str, *options: str
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    num_buckets = vars(args).get("buckets")
    if num_buckets is None and "input" in args:
        num_buckets = estimate_bucket_count(
            spark, get_input_path(args.input, "price_bars")
        )
    if num_buckets is None and vars(args).get("import_from"):
        num_buckets = estimate_bucket_count(
            spark, get_input_path(args.import_from, "fund_metrics")
        )
    return Store(spark, args.store, args.run_time, buckets=num_buckets or 1)


def _load_or_train_model(store: Store, args: Arguments) -> RatingModel | None:
    metrics = store.read(tables.FUND_METRICS)
    settings = ForestSettings(args.trees)
    return training.load_or_train(training.model_of(store), metrics, settings)[0]


@_register_command(
    "run", "--input", "--store", "--as-of", "--run-time", "--period", "--trees"
)
def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full weekly job: collect, retrain, rate and report."""
    log.info(
        "To resume this run after a stop, pass --run-time %s", args.run_time.isoformat()
    )
    run_args = (args.input, args.store, args.as_of, args.run_time)
    settings = ForestSettings(args.trees)
    return weekly.weekly_run(spark, *run_args, period=args.period, settings=settings)


@_register_command(
    "setup", "--store", "--buckets", "--import-from", "--default-funds", "--run-time"
)
def _setup_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the store's tables if they do not exist."""
    store = _open_store(spark, args)
    setup.create_tables(store)
    if args.import_from:
        setup.import_tables(store, args.import_from)
    if args.default_funds:
        collection.register_funds(store, default_listings(spark, store.run_time))
    return setup.describe_tables(store)


@_register_command("collect", "--input", "--store", "--as-of", "--run-time", "--period")
def _collect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register funds and upsert their indicators for the given price period."""
    store = _open_store(spark, args)
    inputs = collection.collection_inputs(store, args.input)
    collection.collect_metrics(store, *inputs, args.as_of, args.period, dealt=True)
    return store.read(tables.COLLECTED_ROWS).orderBy("fund_symbol")


@_register_command(
    "collect-feed", "--input", "--store", "--as-of", "--run-time", "--period"
)
def _collect_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Collect metrics from landed bars, new feed responses and CSV lines combined."""
    store = _open_store(spark, args)
    inputs = read_inputs(spark, args.input, *collection.FEED_INPUTS)
    collection.collect_from_feed(store, *inputs, args.as_of, args.period)
    return store.read(tables.COLLECTED_ROWS).orderBy("fund_symbol")


@_register_command("backfill", "--input", "--store", "--buckets", "--run-time")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill indicators over the full price history of all registered funds."""
    log.info(
        "To resume this load after a stop, pass --run-time %s",
        args.run_time.isoformat(),
    )
    collection.backfill_metrics(
        _open_store(spark, args), read_input(spark, args.input, "price_bars")
    )


@_register_command("apply-updates", "--input", "--store", "--run-time")
def _apply_updates(spark: SparkSession, args: Arguments) -> None:
    """Upsert batches of metric records from other collectors."""
    updates = read_input(spark, args.input, "metric_updates")
    collection.apply_metric_batches(_open_store(spark, args), updates)


@_register_command("append-scores", "--input", "--store", "--as-of", "--run-time")
def _append_scores(spark: SparkSession, args: Arguments) -> None:
    """Append an external model's scores to the stored ratings."""
    scores = read_input(spark, args.input, "pending_scores")
    rating.append_scores(_open_store(spark, args), scores, args.as_of)


@_register_command("load-files", "csv_folder", "--store")
def _load_files(spark: SparkSession, args: Arguments) -> None:
    """Load valid rows from CSV price files and quarantine invalid ones."""
    prices.load_price_lines(
        _open_store(spark, args), read_price_files(spark, args.csv_folder)
    )


@_register_command("train", "--store", "--newest-rows", "--trees")
def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the model on the stored metrics, save it and rank features by importance."""
    store = _open_store(spark, args)
    metrics = store.read(tables.FUND_METRICS)
    settings = ForestSettings(args.trees)
    model = training.train_model(
        training.model_of(store), metrics, settings, args.newest_rows
    )
    return feature_importance(spark, model).orderBy("importance_rank")


@_register_command("rate", "--store", "--as-of", "--run-time", "--trees")
def _rate_funds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rate every registered fund with the saved model; store and report the ratings."""
    store = _open_store(spark, args)
    ratings = rating.generate_recommendations(
        store, lambda: _load_or_train_model(store, args), args.as_of
    )
    log.info(
        "The report is in %s", rating.write_report(store, format_report_lines(ratings))
    )
    return ratings


@_register_command("predict", "symbol", "--store", "--trees")
def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rate one fund without storing the rating."""
    store = _open_store(spark, args)
    metrics = store.table(tables.FUND_METRICS).read_fund(args.symbol)
    return rating.rate_funds(_load_or_train_model(store, args), metrics)


@_register_command("funds", "--store")
def _list_funds(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the registered funds."""
    return _open_store(spark, args).read(tables.FUNDS)


@_register_command("metrics", "--store", "--symbol", "--rows")
def _list_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the latest stored metric rows."""
    table = _open_store(spark, args).table(tables.FUND_METRICS)
    metrics = table.read_fund(args.symbol) if args.symbol else table.read()
    return get_latest_metrics(metrics, rows=args.rows)


@_register_command("latest", "--store")
def _list_latest_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the 50 most recently stored ratings."""
    store = _open_store(spark, args)
    return get_latest_recommendations(
        rating.rating_history(store), store.read(tables.FUNDS)
    ).drop("id")


@_register_command("quarantine", "--store")
def _summarize_quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rejected rows by source and reason."""
    return upkeep.summarize_quarantine(_open_store(spark, args))


@_register_command("superseded", "--store")
def _list_superseded_folders(spark: SparkSession, args: Arguments) -> None:
    """List the data folders that are safe to delete while no job is running."""
    for folder in upkeep.superseded_folders(_open_store(spark, args)):
        print(folder)


@_register_command(
    "stream", "job", "--input", "--store", "--every", "--buckets", "--trees"
)
def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a stored table as input files arrive."""
    store = _open_store(spark, args)
    build_stream, input_names = STREAMS[args.job]
    stream_args = [stream_input(spark, args.input, name) for name in input_names]
    if build_stream is rating_streams.score_metric_records:
        stream_args.append(_load_or_train_model(store, args))
    build_stream(store, *stream_args).start(args.every).awaitTermination()


@_register_command("query", "query", "--input")
def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return QUERIES[args.query](spark, args.input)


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse the command line, defaulting ``run_time`` to now (UTC) and ``as_of`` to its date."""
    parser = argparse.ArgumentParser(prog="fundgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--output", "--show"):
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(handler=handler, run_time=utc_now(), as_of=None)
    args = parser.parse_args(argv)
    args.as_of = args.as_of or args.run_time.date()
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result if it has one."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundgauge").setLevel(logging.INFO)
    result = args.handler(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
