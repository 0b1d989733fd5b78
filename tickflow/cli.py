"""Run one job and print its report as JSON. Locations are paths or URIs that Spark can reach."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.errors import ConfigurationError, TickflowError
from tickflow.plans import compaction, curate, ingest, load, maintenance, workflow
from tickflow.plans.mart import DailyMart
from tickflow.plans.quality_gate import QualityGate
from tickflow.plans.repair import repair_fact
from tickflow.queries import discover_queries
from tickflow.session import build_session
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.raw_zone import Quarantine, RawZone
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming import metrics, responses, ticks

_STREAMING_JOBS = {
    "ingest": responses.QuoteIngester,
    "sessions": responses.FeedSessions,
    "dedup": ticks.TickDeduplicator,
    "upsert": ticks.FactUpserter,
    "board": ticks.QuoteBoard,
    "bars": ticks.HourlyBars,
    "alarm": metrics.FailureAlarm,
    "closing-alarm": metrics.ClosingFailureAlarm,
    "run-failures": metrics.RunFailureMatcher,
}
_MERGE_MODES = {
    "upsert": Warehouse.upsert,
    "insert-new": Warehouse.insert_new,
    "delete": Warehouse.delete_keys,
    "append": Warehouse.append,
}


def _read_optional_parquet(
    spark: SparkSession, location: str | None, schema: str
) -> DataFrame | None:
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(location)
        if location
        else None
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _open_lake(spark: SparkSession, args: Namespace) -> workflow.Lake:
    return workflow.Lake.at(spark, args.lake, args.namespace)


def _poll(spark: SparkSession, args: Namespace):
    """Poll a Parquet table of endpoints (url, and optionally source_id) and store the responses in an inbox."""
    return {
        "responses": ingest.poll(spark.read.parquet(args.endpoints), args.inbox).count()
    }


def _ingest(spark: SparkSession, args: Namespace):
    """Land the ticks of stored responses in the raw zone and quarantine the rejects."""
    return ingest.ingest(
        _read_optional_parquet(spark, args.responses, schemas.QUOTE_RESPONSE),
        RawZone(spark, args.raw),
        Quarantine(spark, args.quarantine),
        sources=_read_optional_parquet(spark, args.sources, schemas.QUOTE_SOURCE),
        strict=args.strict,
    )


def _curate(spark: SparkSession, args: Namespace):
    """Curate the whole raw zone or, with a bookmark, only its new files."""
    zones = RawZone(spark, args.raw), CuratedZone(spark, args.curated)
    return (
        curate.curate_new(*zones, args.bookmark)
        if args.bookmark
        else curate.curate(*zones)
    )


def _load(spark: SparkSession, args: Namespace):
    """Load every new or changed curated partition into the warehouse."""
    gate = QualityGate(spark, args.gate) if args.gate else None
    return load.load_pending(
        CuratedZone(spark, args.curated), _open_warehouse(spark, args), gate=gate
    )


def _load_latest(spark: SparkSession, args: Namespace):
    """Load the newest curated partition, unless the ledger has it."""
    return load.load_latest(
        CuratedZone(spark, args.curated), _open_warehouse(spark, args)
    )


def _backfill(spark: SparkSession, args: Namespace):
    """Rebuild a range of fact days from the curated zone."""
    return load.backfill(
        CuratedZone(spark, args.curated),
        _open_warehouse(spark, args),
        args.first,
        args.last,
    )


def _cycle(spark: SparkSession, args: Namespace):
    """Ingest, curate and load whatever is new in a lake with the standard layout."""
    options = {"publish": args.publish, "gated": args.gated, "refresh_mart": args.mart}
    return workflow.run_cycle(
        _open_lake(spark, args),
        sources=_read_optional_parquet(spark, args.sources, schemas.QUOTE_SOURCE),
        **options,
    )


def _replay_quarantine(spark: SparkSession, args: Namespace):
    """Land a lake's quarantined responses that the providers' field names make readable. The next cycle loads them."""
    lake = _open_lake(spark, args)
    sources = _read_optional_parquet(spark, args.sources, schemas.QUOTE_SOURCE)
    return ingest.replay_quarantine(
        lake.raw, lake.quarantine, lake.ingest_bookmark, sources
    )


def _maintain(spark: SparkSession, args: Namespace):
    """Between two cycles, merge a lake's small files and retire its old raw days."""
    return maintenance.maintain(_open_lake(spark, args), args.keep_raw_from)


def _curate_then_load(spark: SparkSession, args: Namespace):
    """Curate and load whatever is new in a lake whose raw zone is filled by other means."""
    return workflow.curate_then_load(_open_lake(spark, args))


def _bootstrap(spark: SparkSession, args: Namespace):
    """Create the warehouse's tables, and optionally fill them from Parquet exports of an existing warehouse."""
    warehouse = _open_warehouse(spark, args)
    load.bootstrap_warehouse(
        warehouse,
        fact=_read_optional_parquet(spark, args.fact, schemas.TICK),
        staged=_read_optional_parquet(spark, args.staged, schemas.TICK),
        ledger=_read_optional_parquet(spark, args.ledger, schemas.LEDGER_ENTRY),
    )
    return {
        "tables": [
            warehouse.staging_table,
            warehouse.fact_table,
            warehouse.ledger_table,
        ]
    }


def _publish(spark: SparkSession, args: Namespace):
    """Expose the curated zone as an external table, or bring that table up to date."""
    return {"table": CuratedZone(spark, args.curated).publish(args.namespace)}


def _merge(spark: SparkSession, args: Namespace):
    """Merge a Parquet batch of ticks into the fact table."""
    _MERGE_MODES[args.mode](
        _open_warehouse(spark, args),
        _read_optional_parquet(spark, args.batch, schemas.TICK),
    )
    return {"merged": args.mode}


def _repair(spark: SparkSession, args: Namespace):
    """Collapse the repeated rows of the fact table."""
    warehouse = _open_warehouse(spark, args)
    warehouse.fact.recover()
    return {"rows": repair_fact(warehouse.fact.read(), warehouse).count()}


def _mart(spark: SparkSession, args: Namespace):
    """Rebuild the mart of daily bars from the fact table."""
    mart = DailyMart(_open_warehouse(spark, args), args.mart)
    mart.refresh()
    return {"bars": mart.bars.rows().count()}


def _compact_raw(spark: SparkSession, args: Namespace):
    """Copy the raw zone into a new one with few files per day."""
    manifest = compaction.compact_raw(
        RawZone(spark, args.raw).lines(), RawZone(spark, args.destination)
    )
    return [day.asDict() for day in manifest.collect()]


def _compact_curated(spark: SparkSession, args: Namespace):
    """Copy the newest version of every curated tick into a new zone."""
    return compaction.compact_curated(
        CuratedZone(spark, args.curated).versions(),
        CuratedZone(spark, args.destination),
    )


def _stream(spark: SparkSession, args: Namespace):
    """Run a streaming job over the files in an inbox until it has caught up or, with an interval, without end."""
    options = {}
    if args.job == "upsert":
        if not args.warehouse:
            raise ConfigurationError("the upsert stream needs --warehouse")
        options["warehouse"] = _open_warehouse(spark, args)
    if args.job == "run-failures":
        if not args.run_inbox:
            raise ConfigurationError("the run-failures stream needs --run-inbox")
        options["run_inbox"] = args.run_inbox
    if args.job == "closing-alarm":
        options["delay_seconds"] = args.delay_seconds
    job = _STREAMING_JOBS[args.job](spark, args.inbox, args.root, **options)
    if args.interval:
        job.follow(args.interval).awaitTermination()
    else:
        job.catch_up()
    return {"caught_up": args.job}


def _query(spark: SparkSession, args: Namespace):
    """Run a query on a snapshot and write its result to a new Parquet folder."""
    result = discover_queries()[args.name](spark, args.snapshot)
    result.write.parquet(args.output)
    return {"output": args.output, "columns": result.columns}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *locations: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name in locations:
            added.add_argument(f"--{name}", required=True, metavar="LOCATION")
        if {"warehouse", "lake"} & set(locations):
            added.add_argument(
                "--namespace", help="catalog namespace of the warehouse's tables"
            )
        return added

    command(_poll, "endpoints", "inbox")
    ingesting = command(_ingest, "responses", "raw", "quarantine")
    ingesting.add_argument(
        "--sources",
        metavar="LOCATION",
        help="Parquet table of the providers' field names",
    )
    ingesting.add_argument(
        "--strict", action="store_true", help="fail if any response is rejected"
    )
    command(_curate, "raw", "curated").add_argument("--bookmark", metavar="LOCATION")
    loading = command(_load, "curated", "warehouse")
    loading.add_argument(
        "--gate", metavar="LOCATION", help="check days first and keep the verdicts here"
    )
    command(_load_latest, "curated", "warehouse")
    backfilling = command(_backfill, "curated", "warehouse")
    for name in ("--first", "--last"):
        backfilling.add_argument(
            name, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    cycling = command(_cycle, "lake")
    cycling.add_argument(
        "--sources",
        metavar="LOCATION",
        help="Parquet table of the providers' field names",
    )
    cycling.add_argument(
        "--publish", action="store_true", help="expose the curated zone as a table"
    )
    cycling.add_argument(
        "--gated",
        action="store_true",
        help="load only the days that pass the quality gate",
    )
    cycling.add_argument(
        "--mart", action="store_true", help="refresh the daily bars of the loaded days"
    )
    command(_replay_quarantine, "lake", "sources")
    maintaining = command(_maintain, "lake")
    maintaining.add_argument(
        "--keep-raw-from", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    command(_curate_then_load, "lake")
    bootstrapping = command(_bootstrap, "warehouse")
    for name in ("--fact", "--staged", "--ledger"):
        bootstrapping.add_argument(name, metavar="LOCATION")
    command(_publish, "curated").add_argument("--namespace", required=True)
    command(_merge, "batch", "warehouse").add_argument(
        "--mode", choices=_MERGE_MODES, default="upsert"
    )
    command(_repair, "warehouse")
    command(_mart, "warehouse", "mart")
    command(_compact_raw, "raw", "destination")
    command(_compact_curated, "curated", "destination")
    streaming = command(_stream, "inbox", "root")
    streaming.add_argument("job", choices=_STREAMING_JOBS)
    streaming.add_argument(
        "--interval", help='keep looking for new files, for example every "1 minute"'
    )
    streaming.add_argument("--warehouse", metavar="LOCATION", help="for upsert")
    streaming.add_argument("--namespace", help="for upsert")
    streaming.add_argument("--run-inbox", metavar="LOCATION", help="for run-failures")
    streaming.add_argument(
        "--delay-seconds", type=int, default=600, help="for closing-alarm"
    )
    command(_query, "snapshot", "output").add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command line and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickflow").setLevel(logging.INFO)
    try:
        report = args.run(SparkSession.getActiveSession() or build_session(), args)
    except TickflowError as error:
        print(f"tickflow: {error}", file=sys.stderr)
        return 1
    print(
        json.dumps(
            report,
            default=lambda value: asdict(value) if is_dataclass(value) else str(value),
        )
    )
    return 0
