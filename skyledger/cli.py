"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import Box
from skyledger.operators.feed_health import check_freshness
from skyledger.operators.flights import GAP_SECONDS
from skyledger.operators.quality import MIN_DAILY_ROWS, DataCheckError
from skyledger.plans import feed, gold, ingest, marts, nightly, silver
from skyledger.queries.listing import discover_queries
from skyledger.runtime import build_session
from skyledger.sources.bronze import compact_states, scan_states
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.control import await_record_counts
from skyledger.streaming.ingest import start_audited_ingest, start_ingest
from skyledger.streaming.jobs import REPORT_JOBS, RESPONSE_JOBS, start_job
from skyledger.streaming.reports import signal_end_of_input

log = logging.getLogger(__name__)

Args = argparse.Namespace

_OPTIONS = {
    "--landing": {"required": True, "help": "folder in which the stream's input lands"},
    "--snapshots": {"required": True, "help": "Parquet table of feed responses"},
    "--bronze": {"required": True, "help": "folder of position reports"},
    "--target": {"required": True, "help": "folder of the published copy"},
    "--checkpoint": {"required": True, "help": "the stream's checkpoint folder"},
    "--airports": {"required": True, "help": "Parquet table of airports"},
    "--warehouse": {"required": True, "help": "folder of the silver and gold tables"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--database": {
        "default": "skyledger",
        "help": "catalog database (default: %(default)s)",
    },
    "--quarantine": {"help": "folder in which to set faulty responses aside"},
    "--ledger": {
        "help": "folder that accounts for each response and keeps the faulty ones"
    },
    "--history": {
        "nargs": "*",
        "default": [],
        "help": "folders of reports from before the stream",
    },
    "--lamin": {"type": float, "help": "least latitude to store"},
    "--lamax": {"type": float, "help": "greatest latitude to store"},
    "--lomin": {"type": float, "help": "least longitude to store"},
    "--lomax": {"type": float, "help": "greatest longitude to store"},
    "--output": {"help": "new folder for the result as Parquet, instead of showing it"},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time of the run in UTC (default: now)",
    },
    "--date": {"type": date.fromisoformat, "help": "only this ingest date"},
    "--gap-seconds": {
        "type": int,
        "default": GAP_SECONDS,
        "help": "silence that ends a flight",
    },
    "--min-rows": {
        "type": int,
        "default": MIN_DAILY_ROWS,
        "help": "least reports per day",
    },
    "--retries": {
        "type": int,
        "default": nightly.RETRIES,
        "help": "attempts after the first",
    },
    "--drain": {"action": "store_true", "help": "work off the backlog and stop"},
    "--end-of-input": {
        "action": "store_true",
        "help": "nothing more will land: finish and stop",
    },
    "--raw": {"action": "store_true", "help": "each landed file is one response body"},
}


def _ingest(spark: SparkSession, args: Args) -> None:
    """stream landed feed responses into bronze"""
    folders = (args.landing, args.bronze)
    run = (args.checkpoint, args.drain, args.raw, _get_bounding_box(args))
    if args.ledger:
        await_record_counts(*start_audited_ingest(spark, *folders, args.ledger, *run))
    else:
        await_record_counts(start_ingest(spark, *folders, *run))


def _stream(spark: SparkSession, args: Args) -> None:
    """run one of the live jobs on landed responses or reports"""
    airports = spark.read.parquet(args.airports) if args.airports else None
    warehouse = _open_warehouse(spark, args)
    drain = args.drain or args.end_of_input
    if args.end_of_input and args.job in REPORT_JOBS:
        signal_end_of_input(spark, args.landing)
    await_record_counts(
        start_job(args.job, args.landing, warehouse, airports, drain, args.raw)
    )


def _backfill(spark: SparkSession, args: Args) -> None:
    """append a backlog of feed responses to bronze"""
    snapshots = spark.read.parquet(args.snapshots)
    ingest.run_backfill(snapshots, args.bronze, _get_bounding_box(args))
    if args.quarantine:
        ingest.run_quarantine(snapshots, args.quarantine).groupBy(
            "outcome"
        ).count().show()


def _publish(spark: SparkSession, args: Args) -> None:
    """check the stream's bronze and any earlier reports, and copy them into few large files"""
    sources = [*args.history, args.bronze]
    for source in sources:
        silver.require_bronze_schema(spark, source)
    compact_states(spark, sources, args.target, args.date)


def _health(spark: SparkSession, args: Args) -> None:
    """fail unless bronze received reports in the last five minutes"""
    check = check_freshness(scan_states(spark, args.bronze), args.clock).first()
    if not check.healthy:
        raise DataCheckError(
            f"the stream needs a restart: age_seconds is {check.age_seconds}"
        )
    log.info("the newest report is %d seconds old", check.age_seconds)


def _flights(spark: SparkSession, args: Args) -> None:
    """upsert the flights table from bronze"""
    airports = spark.read.parquet(args.airports)
    silver.run_flights(
        args.bronze, airports, _open_warehouse(spark, args).flights, args.gap_seconds
    )


def _refresh(spark: SparkSession, args: Args) -> None:
    """rebuild the flights of aircraft with reports from one ingest date, and list the changes"""
    states = silver.read_validated_states(spark, args.bronze)
    arrived = scan_states(spark, args.bronze, args.date)
    airports = spark.read.parquet(args.airports)
    target = _open_warehouse(spark, args).flights
    _write_or_show(silver.refresh_flights(states, arrived, airports, target), args)


def _anomalies(spark: SparkSession, args: Args) -> None:
    """replace the anomaly table from bronze"""
    silver.run_anomalies(
        args.bronze, _open_warehouse(spark, args).anomalies, args.clock
    )


def _gold(spark: SparkSession, args: Args) -> None:
    """update the airport, carrier and congestion tables"""
    gold.run_warehouse_gold(args.bronze, _open_warehouse(spark, args))


def _marts(spark: SparkSession, args: Args) -> None:
    """serve the marts as views and test them"""
    warehouse = _open_warehouse(spark, args)
    marts.register_marts(warehouse)
    marts.require_valid_marts(warehouse)


def _nightly(spark: SparkSession, args: Args) -> None:
    """check bronze, then run flights, anomalies, gold and marts"""
    airports = spark.read.parquet(args.airports)
    warehouse = _open_warehouse(spark, args)
    nightly.run_nightly(
        args.bronze, airports, warehouse, args.clock, args.min_rows, args.retries
    )


def _feed(spark: SparkSession, args: Args) -> None:
    """ingest what has landed, publish bronze, and run the night on the copy"""
    folders = args.landing, args.bronze, args.checkpoint, args.target
    airports = spark.read.parquet(args.airports)
    warehouse = _open_warehouse(spark, args)
    night = args.clock, args.min_rows, args.retries
    feed.run_feed_to_marts(
        *folders, airports, warehouse, args.history, *night, raw=args.raw
    )


def _query(spark: SparkSession, args: Args) -> None:
    """run one of the ready-made queries"""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _get_bounding_box(args: Args) -> Box:
    return Box(args.lamin, args.lamax, args.lomin, args.lomax)


def _open_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse.open(spark, args.database, args.warehouse)


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: as configured)")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Args], None], *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    tables = ("--warehouse", "--database")
    box = ("--lamin", "--lamax", "--lomin", "--lomax")
    intake = ("--landing", "--bronze", "--checkpoint", "--raw")
    night = ("--airports", *tables, "--clock", "--min-rows", "--retries")
    add(_ingest, *intake, "--drain", "--ledger", *box)
    stream = add(_stream, "--landing", *tables, "--drain", "--end-of-input", "--raw")
    stream.add_argument("job", choices=RESPONSE_JOBS + REPORT_JOBS)
    stream.add_argument(
        "--airports", help="Parquet table of airports, for the last two jobs"
    )
    add(_backfill, "--snapshots", "--bronze", "--quarantine", *box)
    add(_publish, "--bronze", "--history", "--target", "--date")
    add(_health, "--bronze", "--clock")
    add(_flights, "--bronze", "--airports", *tables, "--gap-seconds")
    add(_refresh, "--bronze", "--airports", *tables, "--date", "--output")
    add(_anomalies, "--bronze", *tables, "--clock")
    add(_gold, "--bronze", *tables)
    add(_marts, *tables)
    add(_nightly, "--bronze", *night)
    add(_feed, *intake, "--history", "--target", *night)
    queries = dict(sorted(discover_queries().items()))
    query = add(_query, "--data", "--output")
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if the data fails a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except DataCheckError as failure:
        log.error("%s", failure)
        return 1
    return 0
