"""Command-line interface: `python -m quayside <command>`. Exits with status 0 only if all requested work succeeded."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from quayside.model import Run, utc_now
from quayside.objects import ObjectConfig, UnknownObjectError
from quayside.operators import slicing
from quayside.operators.catalog import (
    LARGE_THRESHOLD,
    MAX_STATISTICS_AGE_DAYS,
    SPLIT_THRESHOLD,
    SourceCatalog,
)
from quayside.plans import (
    backlog,
    intake,
    landing,
    load_requests,
    maintenance,
    staging_steps,
)
from quayside.plans.bulk_load import SLICES_PER_COMMIT, BulkLoader
from quayside.plans.load_requests import UnknownJobError
from quayside.plans.loads import LoadStatus, SlicingOptions, create_job_control
from quayside.plans.second_layer import SecondLayer
from quayside.plans.staging import MergeFailed, StagingJob, UnfinishedRun
from quayside.plans.staging_tables import create_staging_tables
from quayside.session import ScratchFolder, build_session
from quayside.sources.databases import Database, JdbcDatabase, ParquetDatabase
from quayside.sources.folder import Folder
from quayside.sources.store import ConcurrentCommitError, Store
from quayside.sources.tables import read_table, stream_table
from quayside.sources.text_files import read_lines
from quayside.streaming import incremental
from quayside.streaming import landing as landing_streams
from quayside.streaming import records as record_streams

log = logging.getLogger("quayside")

SLICE_METHODS = {
    "equal-count": slicing.slice_by_equal_count,
    "rank": slicing.slice_by_rank,
    "sketch": slicing.slice_by_sketch,
    "equal-width": slicing.slice_by_equal_width,
}
CATALOG_TABLES = ("view_schemas", "catalog_columns", "table_stats")
LINE_STREAMS = {
    "staging": landing_streams.stage_deliveries,
    "intake": landing_streams.load_arrivals,
    "arrivals": landing_streams.log_arrivals,
}
RECORD_STREAMS = {
    "upsert": record_streams.start_stage_upsert,
    "feed": record_streams.start_change_feed_append,
    "copies": record_streams.count_duplicates,
}


class PartialFailureError(RuntimeError):
    """The command completed, but some of its work failed. The failures have been logged."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    store = Store(Folder(spark or build_session(options.master), options.store))
    if options.command is not _init and not store.version:
        log.error("%s is not a store; start it with the init command", options.store)
        return 1
    try:
        options.command(store, Run(options.run_id, options.run_time), options)
    except (
        UnknownObjectError,
        UnknownJobError,
        UnfinishedRun,
        MergeFailed,
        ConcurrentCommitError,
        PartialFailureError,
        ValueError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quayside",
        description="Change-record staging and bulk table loads on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    now = utc_now()

    def add_command(
        name: str,
        command: Callable[[Store, Run, Namespace], None],
        *,
        inputs: bool = False,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--store", required=True, help="the folder that holds the published tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, where spark-submit does not give one"
        )
        subparser.add_argument(
            "--run-id",
            default=f"{now:%Y%m%d%H%M%S%f}",
            help="give a stopped run's id to continue it",
        )
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=now.replace(microsecond=0),
        )
        if inputs:
            subparser.add_argument(
                "--inputs",
                required=True,
                help="the folder with the input and control tables",
            )
        return subparser

    init_parser = add_command("init", _init)
    for table in ("prestage", "stage", "job-control"):
        init_parser.add_argument(
            f"--{table}", metavar="PARQUET", help=f"existing {table} data to start from"
        )

    stage_parser = add_command("stage", _stage, inputs=True)
    stage_parser.add_argument(
        "--object",
        action="append",
        dest="objects",
        help="an object to run; all by default",
    )
    stage_parser.add_argument(
        "--pass-deleted-keys",
        action="store_true",
        help="pass over changes to deleted keys",
    )
    source_group = stage_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--landing",
        help="read, then archive, the files below this folder instead of landing_lines",
    )
    source_group.add_argument(
        "--skip-files",
        action="store_true",
        help="only re-drive what waits in the pre-stage",
    )
    source_group.add_argument(
        "--reload",
        action="store_true",
        help="also load the files that were loaded before",
    )

    for name, command in (("validate", _validate), ("manifests", _manifests)):
        add_command(name, command, inputs=True).add_argument(
            "--landing", help="read the files below this folder instead"
        )
    add_command("acknowledge", _acknowledge).add_argument(
        "--where", default="true", help="a condition on the rows taken"
    )
    add_command("feed", _feed)
    add_command("drain", _drain)
    add_command("backfill", _backfill)
    _add_load_options(add_command("load", _load))
    add_command("reopen", _reopen).add_argument("jobs", nargs="+", metavar="JOB_ID")

    stream_parser = add_command("stream", _stream, inputs=True)
    stream_parser.add_argument("job", choices=[*LINE_STREAMS, *RECORD_STREAMS])
    follow_parser = add_command("follow", _follow, inputs=True)
    follow_parser.add_argument("table")
    follow_parser.add_argument(
        "--column", required=True, help="the time column that selects rows"
    )
    follow_parser.add_argument(
        "--after", required=True, type=datetime.fromisoformat, help="the starting mark"
    )
    watch_parser = add_command("watch", _watch, inputs=True)
    for subparser in (watch_parser, add_command("receive", _receive, inputs=True)):
        subparser.add_argument(
            "--landing",
            required=True,
            help="the folder below which the landing folders lie",
        )
    for subparser in (stream_parser, follow_parser, watch_parser):
        subparser.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute', instead of catching up",
        )

    add_command("compact", _compact).add_argument("tables", nargs="+", metavar="TABLE")
    add_command("show", _show).add_argument("table", nargs="?")
    return parser


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        action="append",
        required=True,
        type=_parse_assignment,
        metavar="NAME=FOLDER|JDBC_URL",
        help="a source",
    )
    request_group = parser.add_mutually_exclusive_group(required=True)
    request_group.add_argument(
        "--table",
        metavar="DATABASE.SCHEMA.TABLE",
        help="run the registered job of this table",
    )
    request_group.add_argument(
        "--job", metavar="JOB_ID", help="run this registered job"
    )
    request_group.add_argument(
        "--list",
        metavar="FILE",
        help="load the tables in this parameter file; needs --inputs",
    )
    request_group.add_argument(
        "--schema",
        metavar="DATABASE.SCHEMA",
        help="load all its tables in full; needs --inputs",
    )
    request_group.add_argument(
        "--pending", action="store_true", help="run all pending jobs"
    )
    request_group.add_argument(
        "--resume", action="store_true", help="finish all stopped loads"
    )
    parser.add_argument(
        "--inputs",
        help=f"plan by the catalog in this folder: {', '.join(CATALOG_TABLES)}",
    )
    parser.add_argument(
        "--max-statistics-age",
        type=int,
        default=MAX_STATISTICS_AGE_DAYS,
        metavar="DAYS",
    )
    parser.add_argument(
        "--split-threshold",
        type=int,
        default=SPLIT_THRESHOLD,
        help="rows from which a table is sliced",
    )
    parser.add_argument(
        "--large-threshold",
        type=int,
        default=LARGE_THRESHOLD,
        help="rows from which a table is large",
    )
    parser.add_argument("--split-column")
    parser.add_argument("--slices", type=int)
    parser.add_argument("--method", choices=SLICE_METHODS)
    parser.add_argument(
        "--rule",
        choices=["oracle", "teradata"],
        help="the family whose slice counts apply to all",
    )
    parser.add_argument("--slices-per-commit", type=int, default=SLICES_PER_COMMIT)
    parser.add_argument(
        "--second-layer",
        metavar="NAME",
        help="push each loaded target on into this layer",
    )
    parser.add_argument(
        "--key",
        action="append",
        default=[],
        help="a key column of the second-layer tables",
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _objects(store: Store, options: Namespace) -> ObjectConfig:
    tables = ("object_params", "text_replacements")
    return ObjectConfig.read(
        *(read_table(store.spark, options.inputs, name) for name in tables)
    )


def _init(store: Store, run: Run, options: Namespace) -> None:
    """Start a store, empty or from existing tables."""
    seed_paths = (options.prestage, options.stage, options.job_control)
    prestage, stage, job_control = (
        path and Folder(store.spark, path).location for path in seed_paths
    )
    create_staging_tables(store, prestage, stage)
    create_job_control(store, job_control)


def _stage(store: Store, run: Run, options: Namespace) -> None:
    """Load landing lines, classify the waiting records, merge the accepted ones and write the ledgers."""
    job = StagingJob(
        store,
        _objects(store, options),
        run,
        options.objects,
        pass_deleted_keys=options.pass_deleted_keys,
    )
    log.info("run %s starts at step '%s'", run.id, job.step)
    if options.landing:
        landing.stage_files(job, Folder(store.spark, options.landing))
    else:
        lines = (
            None
            if options.skip_files
            else read_table(store.spark, options.inputs, "landing_lines")
        )
        job.execute(lines, reload=options.reload)


def _validate(store: Store, run: Run, options: Namespace) -> None:
    """Report the lines that a load would reject, and load nothing."""
    objects = _objects(store, options)
    with ScratchFolder(store.spark) as scratch:
        if options.landing:
            lines = landing.LandingBatch(
                store, Folder(store.spark, options.landing), objects, run, scratch
            ).lines
        else:
            lines = read_table(store.spark, options.inputs, "landing_lines")
        intake.validate_lines(store, lines, objects, run).groupBy(
            "category"
        ).count().show()


def _receive(store: Store, run: Run, options: Namespace) -> None:
    """Load delivered files into the pre-stage and archive them, leaving the merge to a later run."""
    landing.load_files(
        store, Folder(store.spark, options.landing), _objects(store, options), run
    )


def _manifests(store: Store, run: Run, options: Namespace) -> None:
    """Load new logs of archive contents."""
    if options.landing:
        lines = read_lines(Folder(store.spark, options.landing))
    else:
        lines = read_table(store.spark, options.inputs, "manifest_lines")
    intake.load_manifests(store, lines)


def _acknowledge(store: Store, run: Run, options: Namespace) -> None:
    """Record that the downstream consumer has taken the stage rows."""
    staging_steps.acknowledge_stage(store, options.where)


def _feed(store: Store, run: Run, options: Namespace) -> None:
    """Append the records that were not fed yet to the change feed."""
    staging_steps.append_to_change_feed(store, run)


def _drain(store: Store, run: Run, options: Namespace) -> None:
    """Apply the whole backlog, each key's changes in load order."""
    backlog.drain_fifo(store, run)


def _backfill(store: Store, run: Run, options: Namespace) -> None:
    """Apply the whole backlog as one latest-wins run per load day."""
    backlog.backfill_by_day(store, run).show(truncate=False)


def _database(spark: SparkSession, name: str, location: str) -> Database:
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, f"source_{name}", {"url": location})
    entries = Folder(spark, location).names()
    return ParquetDatabase(
        spark,
        location,
        (e.removesuffix(".parquet") for e in entries if e.endswith(".parquet")),
    )


def _load(store: Store, run: Run, options: Namespace) -> None:
    """Copy source tables to targets, in full or from their stored marks."""
    databases = {
        name: _database(store.spark, name, location)
        for name, location in options.database
    }
    second_layer = (
        SecondLayer(options.second_layer, options.key) if options.second_layer else None
    )
    catalog = None
    if options.inputs:
        tables = (
            read_table(store.spark, options.inputs, name) for name in CATALOG_TABLES
        )
        catalog = SourceCatalog(*tables, run.time, options.max_statistics_age)
    loader = BulkLoader(
        store, databases, run, options.slices_per_commit, second_layer, catalog
    )
    outcomes = _run_request(loader, options)
    if failures := [
        f"{count} {outcome}"
        for outcome, count in outcomes.items()
        if outcome != LoadStatus.LOADED
    ]:
        raise PartialFailureError(
            f"{', '.join(failures)}; see request {run.id} in the logs"
        )


def _run_request(loader: BulkLoader, options: Namespace) -> Counter[str]:
    thresholds = {
        "split_threshold": options.split_threshold,
        "large_threshold": options.large_threshold,
    }
    slicing_options = SlicingOptions(
        options.split_column,
        options.slices,
        SLICE_METHODS.get(options.method),
        **thresholds,
    )
    if options.rule:
        slicing_options = replace(
            slicing_options,
            rule=slicing_options.family_rule(is_teradata=options.rule == "teradata"),
        )
    if options.resume:
        return load_requests.resume_interrupted_loads(loader)
    if options.pending:
        return load_requests.load_pending(loader, slicing_options)
    if options.schema:
        return load_requests.load_schema(loader, options.schema, slicing_options)
    if options.list:
        spark = loader.store.spark
        folder, _, name = Folder(spark, options.list).location.rpartition("/")
        report, outcomes = load_requests.load_job_list(
            loader, read_lines(Folder(spark, folder), [name]), slicing_options
        )
        report.orderBy("line_number").show(truncate=False)
        return outcomes
    if options.table:
        load = load_requests.load_by_table(loader, options.table, slicing_options)
    else:
        load = load_requests.load_by_job(loader, options.job, slicing_options)
    return load_requests.count_load_outcomes([load] if load else [])


def _reopen(store: Store, run: Run, options: Namespace) -> None:
    """Make completed jobs pending again."""
    load_requests.reopen_jobs(store, options.jobs)


def _stream(store: Store, run: Run, options: Namespace) -> None:
    """Run a staging job on a stream of landing lines or change records."""
    if options.job in LINE_STREAMS:
        lines = stream_table(store.spark, options.inputs, "landing_lines")
        query = LINE_STREAMS[options.job](
            lines, store, _objects(store, options), every=options.every
        )
    else:
        records = stream_table(store.spark, options.inputs, "prestage_records")
        query = RECORD_STREAMS[options.job](records, store, every=options.every)
    query.awaitTermination()


def _watch(store: Store, run: Run, options: Namespace) -> None:
    """Stage and archive files as they arrive in the landing folders."""
    root = Folder(store.spark, options.landing)
    landing_streams.watch_folders(
        root, store, _objects(store, options), every=options.every
    ).awaitTermination()


def _follow(store: Store, run: Run, options: Namespace) -> None:
    """Copy the newly committed rows of a source table to a target of the same name."""
    source_df = stream_table(store.spark, options.inputs, options.table)
    query = incremental.copy_new_rows(
        source_df,
        store,
        options.table,
        options.column,
        options.after,
        every=options.every,
    )
    query.awaitTermination()


def _compact(store: Store, run: Run, options: Namespace) -> None:
    """Merge the small files of append-only tables, and list the data folders that are no longer in use."""
    for table in options.tables:
        maintenance.compact(store, table)
    print(*store.superseded_folders(), sep="\n")


def _show(store: Store, run: Run, options: Namespace) -> None:
    """List the published tables, or show the first rows of one."""
    if not options.table:
        print(*sorted(store.tables), sep="\n")
    elif options.table in store.tables:
        store.read(options.table).show(truncate=60)
    else:
        raise ValueError(f"there is no table {options.table}")
