"""The command line: one subcommand for each job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import importlib
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from scoreloom.errors import ScoreloomError
from scoreloom.lake import Lake
from scoreloom.models.imported import import_model
from scoreloom.plans import (
    experiments,
    feature_store,
    intake,
    monitoring,
    preparation,
    scoring,
    training,
    usage,
)
from scoreloom.plans.backtest import rank_versions
from scoreloom.plans.full_cycle import FullCycle
from scoreloom.plans.requests import serve_requests_by_stage, serve_requests
from scoreloom.presets import CHURN_MODEL, CHURN_EXTENDED, ROLLING_FEATURES, USER_STATS
from scoreloom.session import build_session
from scoreloom.sources import synthetic
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.dated import date_range
from scoreloom.sources.files import build_folder_inventory
from scoreloom.sources.schemas import DEDUPLICATION_KEYS, TABLE_SCHEMAS
from scoreloom.sources.usage_lines import format_lines
from scoreloom.streaming import features, serving
from scoreloom.streaming.feed import Feed
from scoreloom.tracking.registry import Run, derive_run_id
from scoreloom.tracking.runs import get_latest_runs
from scoreloom.tracking.tree_imports import (
    IMPORT_TAG,
    read_ensembles,
    register_ensembles,
)
from scoreloom.tracking.versions import STAGES, with_stages

Arguments = argparse.Namespace
Job = Callable[[Lake, Arguments], DataFrame | None]

FALLBACKS = {"previous-day": intake.previous_day, "invented": intake.invented_customers}

VIEWS = {view.name: view for view in (USER_STATS, ROLLING_FEATURES)}

STREAMS = {
    "customers": lambda lake, feed: [features.start_customer_stream(lake, feed)],
    "requests": lambda lake, feed: [serving.start_scoring_stream(lake, feed)],
    "predictions": lambda lake, feed: [serving.start_monitoring_stream(lake, feed)],
    "user-stats": lambda lake, feed: [
        features.start_feature_view_stream(lake, feed, USER_STATS)
    ],
    "purchases": lambda lake, feed: [features.start_purchase_stream(lake, feed)],
    "usage": features.follow_usage,
}


def generate(lake: Lake, args: Arguments) -> None:
    """Land invented customer and usage files, to try the other jobs out."""
    days = date_range(args.date, args.until)
    midnight = datetime.combine(args.date, time.min)
    lake.raw_customers.write(
        synthetic.generate_labelled_customers(lake.spark, days, args.rows)
    )
    lake.usage_files.write(
        format_lines(
            synthetic.generate_hourly_usage(lake.spark, 24 * len(days), midnight)
        )
    )


def land(lake: Lake, args: Arguments) -> None:
    """Store customer records or usage lines in their dated folders, replacing the days that they cover."""
    table = {"customer_days": lake.raw_customers, "usage_csv_lines": lake.usage_files}[
        args.table
    ]
    table.land(_read(lake, args.table, args.source))


def screen(lake: Lake, args: Arguments) -> DataFrame:
    """Quarantine landed records that break a range rule."""
    raw = lake.raw_customers
    return intake.validate_and_store_customers(
        lake, raw.read(raw.run_dates(args.date, args.until))
    ).orderBy("ds", "column_name")


def prepare(lake: Lake, args: Arguments) -> DataFrame:
    """Turn landed days into train and test sets, and check them."""
    days = preparation.prepare_days(
        lake, args.date, args.until, labelled_only=args.labelled_only
    )
    return (
        preparation.validate_days(lake, days, strict=args.strict)
        .drop("feature_list")
        .orderBy("ds")
    )


def train(lake: Lake, args: Arguments) -> DataFrame:
    """Train the candidates on a prepared day and register the best."""
    candidates = {
        name: trainer
        for name, trainer in training.CANDIDATES.items()
        if name in args.candidates
    }
    return training.train_and_register(lake, args.date, candidates, args.training_id)


def score(lake: Lake, args: Arguments) -> DataFrame:
    """Score landed days, publish the scores and summaries, and show the alerts."""
    job = scoring.score_days_by_stage if args.by_stage else scoring.score_days
    job(lake, args.date, args.until, FALLBACKS.get(args.fallback))
    dates = args.date, args.until or args.date
    lake.summaries.read(lake.summaries.stored_days(*dates)).orderBy(
        "prediction_date"
    ).show(args.show, truncate=False)
    return lake.alerts.read(lake.alerts.stored_days(*dates)).orderBy(
        "prediction_date", "alert_rank"
    )


def score_file(lake: Lake, args: Arguments) -> None:
    """Append a score and a risk band to every row of a customer CSV file."""
    write_csv(
        scoring.score_file(lake.churn_model, args.source, args.version),
        args.output,
        replace=False,
    )


def answer(lake: Lake, args: Arguments) -> DataFrame:
    """Answer logged scoring requests in bulk."""
    requests = _read(lake, "scoring_requests", args.source)
    if args.by_stage:
        return (
            serve_requests_by_stage(
                lake, replace(lake.churn_model, name=args.by_stage), requests
            )
            .groupBy("status")
            .count()
        )
    return serve_requests(lake, requests).groupBy("status").count()


def register_model(lake: Lake, args: Arguments) -> DataFrame:
    """Register a Spark ML folder or an ONNX file from elsewhere as the churn model's next version."""
    model = import_model(lake.spark, args.source, CHURN_EXTENDED, args.inputs)
    tags = {
        "model_type": model.flavor,
        "data_date": args.data_date,
        IMPORT_TAG: args.source,
    }
    run = Run(
        CHURN_MODEL,
        "import",
        derive_run_id(CHURN_MODEL, args.source, str(args.data_date)),
        tags=tags,
    )
    if not lake.registry.logged([run.run_id]):
        lake.registry.log_model(run, model)
        lake.registry.log_run(run)
    lake.registry.register_run(CHURN_MODEL, run, tags)
    return versions(lake, args)


def register_trees(lake: Lake, args: Arguments) -> DataFrame:
    """Register the usable ensembles in a folder of tree tables as the churn model's next versions."""
    register_ensembles(
        lake.registry,
        CHURN_MODEL,
        read_ensembles(lake.spark, args.source, CHURN_EXTENDED),
    )
    return versions(lake, args)


def backtest(lake: Lake, args: Arguments) -> DataFrame:
    """Rank all loadable versions of the churn model by their error on landed days."""
    model, raw = lake.churn_model, lake.raw_customers
    models = model.load_all(
        [
            row.model_version
            for row in model.usable_versions().select("model_version").collect()
        ]
    )
    records = raw.read(raw.run_dates(args.date, args.until))
    return rank_versions(records, model.offered, models).orderBy("ds", "rmse_rank")


def cycle(lake: Lake, args: Arguments) -> DataFrame:
    """Prepare, train on and score all landed days in one go, going on where that cycle stopped."""
    scores = FullCycle(lake, args.cycle_id).run(lake.raw_customers.read())
    return scores.groupBy("model_version", "split", "risk_category").count()


def experiment(lake: Lake, args: Arguments) -> DataFrame:
    """Run the linear or the forest experiment on labelled samples, and show the newest runs."""
    samples = _read(lake, "lab_samples", args.source)
    if args.model == "linear":
        experiments.register_linear_model(lake.registry, samples)
    else:
        experiments.run_forest_experiment(lake, samples)
    return runs(lake, args)


def self_check(lake: Lake, args: Arguments) -> DataFrame:
    """Fit and register a model on invented samples, and show its weights beside the true ones."""
    outcome = experiments.register_linear_model(
        lake.registry,
        synthetic.generate_regression_samples(lake.spark, args.rows),
        "self_check",
    )
    rows = zip(
        outcome.model.signature.names, synthetic.SAMPLE_WEIGHTS, outcome.model.weights
    )
    return lake.spark.createDataFrame(
        rows, "feature string, true_weight double, fitted_weight double"
    )


def usage_features(lake: Lake, args: Arguments) -> DataFrame:
    """Publish the category features of landed usage files."""
    return usage.publish_category_features(lake, args.date, args.until).orderBy(
        "file_date", "category"
    )


def user_features(lake: Lake, args: Arguments) -> DataFrame:
    """Compute the user features at the end of those days from raw activity."""
    activity = _read(lake, "user_activity", args.source)
    return feature_store.backfill_user_stats(
        lake, activity, args.until or args.date, args.date
    )


def materialize(lake: Lake, args: Arguments) -> DataFrame:
    """Load a time range of a feature view into its online table. A load that was stopped goes on where it was."""
    feature_store.materialize_in_steps(
        lake, VIEWS[args.view], args.source, args.start, args.end
    )
    return lake.online_table(VIEWS[args.view]).read()


def rolling_features(lake: Lake, args: Arguments) -> DataFrame:
    """Compute the seven-day features from raw activity, and load all of them into their online table."""
    source = feature_store.publish_rolling_features(
        lake, _read(lake, "user_activity", args.source)
    )
    feature_store.materialize(lake, ROLLING_FEATURES, source)
    return lake.online_table(ROLLING_FEATURES).read()


def look_up(lake: Lake, args: Arguments) -> DataFrame:
    """Fetch the current features of some users from an online table."""
    return feature_store.get_online_features(
        lake, VIEWS[args.view], lake.spark.read.parquet(args.source), args.features
    )


def report(lake: Lake, args: Arguments) -> DataFrame:
    """Publish the summaries and high-risk rosters of a log of served scores."""
    served = _read(lake, "prediction_log", args.source)
    monitoring.publish_high_risk_customers(lake, served)
    return monitoring.publish_summaries(lake, served).orderBy(
        "prediction_date", "model_version"
    )


def follow(lake: Lake, args: Arguments) -> None:
    """Process the Parquet files that have arrived in a folder, or keep watching it."""
    for stream in STREAMS[args.stream](
        lake, Feed(args.source, args.files_per_batch, args.poll)
    ):
        stream.awaitTermination()


def runs(lake: Lake, args: Arguments) -> DataFrame:
    """Show the newest runs of every experiment."""
    return get_latest_runs(lake.registry.runs, lake.registry.metrics).orderBy(
        "experiment", "recency_rank"
    )


def versions(lake: Lake, args: Arguments) -> DataFrame:
    """Show the registered versions with their stages."""
    staged = with_stages(lake.registry.versions, lake.registry.stage_events)
    return staged.select("model_name", "model_version", "stage", "tags").orderBy(
        "model_name", "model_version"
    )


def set_stage(lake: Lake, args: Arguments) -> None:
    """Move one version to a stage."""
    lake.registry.set_stage(args.model, args.version, args.stage)


def promote(lake: Lake, args: Arguments) -> DataFrame:
    """Promote every model's newest Staging version and archive what it replaces."""
    return lake.registry.promote()


def inventory(lake: Lake, args: Arguments) -> DataFrame:
    """Show the number and size of data files in each folder of the lake."""
    return build_folder_inventory(lake.spark, lake.root).orderBy("folder")


def query(lake: Lake, args: Arguments) -> DataFrame:
    """Run one of scoreloom.queries, named like scoring.risk_band_overview, on a folder of tables."""
    return args.name(lake.spark, args.source)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each is named after its function and described by its docstring."""
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    parser.add_argument(
        "--lake",
        help="root folder or URI of the lake; every command but 'query' needs it",
    )
    parser.add_argument(
        "--registry", help="folder of the registry tables, if they lie outside the lake"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Job, *, source: str | None = None, dates: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        if source:
            sub.add_argument("source", help=source)
        if dates:
            sub.add_argument(
                "date",
                type=date.fromisoformat,
                help="the run date, or the first of a range",
            )
            sub.add_argument(
                "--until", type=date.fromisoformat, help="the last date of a range"
            )
        return sub

    command(generate, dates=True).add_argument(
        "--rows", type=int, default=1000, help="records per day"
    )
    sub = command(land, source="Parquet rows to land")
    sub.add_argument(
        "--table", choices=["customer_days", "usage_csv_lines"], default="customer_days"
    )
    command(screen, dates=True)
    sub = command(prepare, dates=True)
    sub.add_argument(
        "--labelled-only", action="store_true", help="leave records without a label out"
    )
    sub.add_argument(
        "--strict",
        action="store_true",
        help="fail if a day's sets don't pass their checks",
    )
    sub = command(train)
    sub.add_argument("date", type=date.fromisoformat)
    sub.add_argument(
        "--candidates",
        nargs="+",
        choices=training.CANDIDATES,
        default=training.CANDIDATES,
    )
    sub.add_argument("--training-id", help="a new id trains on the same day again")
    sub = command(score, dates=True)
    sub.add_argument(
        "--by-stage",
        action="store_true",
        help="choose the model by stage and adapt to each batch",
    )
    sub.add_argument(
        "--fallback", choices=FALLBACKS, help="what to score on a date without a file"
    )
    sub = command(score_file, source="CSV file or folder")
    sub.add_argument("output", help="a new folder for the scored CSV")
    sub.add_argument("--version", type=int, help="default: the highest")
    sub = command(answer, source="Parquet scoring requests")
    sub.add_argument(
        "--by-stage",
        nargs="?",
        const=CHURN_MODEL,
        metavar="MODEL",
        help="serve by this model's stages",
    )
    sub = command(register_model, source="Spark ML folder or .onnx file")
    sub.add_argument(
        "data_date", type=date.fromisoformat, help="the date of its training data"
    )
    sub.add_argument(
        "--inputs", nargs="+", help="in order, for a model that takes one vector"
    )
    command(register_trees, source="folder of tree_models, tree_inputs and tree_nodes")
    command(backtest, dates=True)
    command(cycle).add_argument("cycle_id")
    command(experiment, source="Parquet samples").add_argument(
        "model", choices=["linear", "forest"]
    )
    command(self_check).add_argument("--rows", type=int, default=1000)
    command(usage_features, dates=True)
    command(user_features, source="Parquet user activity", dates=True)
    sub = command(materialize, source="Parquet rows of the feature view")
    sub.add_argument("start", type=datetime.fromisoformat)
    sub.add_argument("end", type=datetime.fromisoformat, help="not included")
    sub.add_argument("--view", choices=VIEWS, default=USER_STATS.name)
    command(rolling_features, source="Parquet user activity")
    sub = command(look_up, source="Parquet rows with a user_id")
    sub.add_argument("--view", choices=VIEWS, default=USER_STATS.name)
    sub.add_argument("--features", nargs="+", help="default: all")
    command(report, source="Parquet prediction log")
    sub = command(follow, source="folder in which Parquet files arrive")
    sub.add_argument("stream", choices=STREAMS)
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--poll", help="keep looking at this interval, such as '30 seconds'"
    )
    sub = command(set_stage)
    sub.add_argument("version", type=int)
    sub.add_argument("stage", choices=STAGES)
    sub.add_argument("--model", default=CHURN_MODEL)
    for job in (promote, versions, runs, inventory):
        command(job)
    command(query, source="folder of tables").add_argument("name", type=_find_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not args.lake and args.job is not query:
        parser.error("--lake is required")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = args.job(
            Lake(spark, args.lake, args.registry) if args.lake else Lake.scratch(spark),
            args,
        )
        if result is not None:
            result.show(args.show, truncate=False)
    except ScoreloomError as error:
        print(f"scoreloom: {error}", file=sys.stderr)
        return 1
    return 0


def _read(lake: Lake, table: str, path: str) -> DataFrame:
    """Parquet rows under a table's declared schema, without repeated deliveries."""
    rows = lake.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    return rows.distinct() if table in DEDUPLICATION_KEYS else rows


def _find_query(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        return getattr(importlib.import_module(f"scoreloom.queries.{module}"), function)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None
