"""Command-line interface with one subcommand per job, for ``spark-submit`` and schedulers."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from orderflow import schemas
from orderflow.jobs import archiving, compaction, erasure, imports, repairs
from orderflow.jobs.archiving import SIZE_LIMIT_MB, ArchivePolicy
from orderflow.jobs.collection_archiving import archive_collection, maintain_collections
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.jobs.dashboard import (
    StoreDashboard,
    export_sales_table,
    refresh_dashboard,
)
from orderflow.jobs.maintenance import combine_small_writes, run_maintenance_cycle
from orderflow.jobs.onboarding import load_shop_files
from orderflow.operators import history
from orderflow.operators.documents import order_date, order_facts
from orderflow.operators.messages import encode_documents
from orderflow.plans.catalogue import all_plans
from orderflow.session import build_session
from orderflow.sources import files
from orderflow.sources.collection import DocumentCollection, open_collection
from orderflow.sources.store import ARCHIVE, LIVE, Store
from orderflow.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from orderflow.streaming import ingest as ingests
from orderflow.streaming.catalogue import VIEWS
from orderflow.streaming.refresh import start_dashboard_refresh
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_5_SECONDS,
    Trigger,
    run_until_done,
)

ArgumentAdder = Callable[[argparse.ArgumentParser], object]
Command = Callable[[Namespace], None]

COMMANDS: list[tuple[Command, Sequence[ArgumentAdder]]] = []
IMPORTABLE_TABLES = (LIVE, ARCHIVE, "archive_summaries", *schemas.DIMENSIONS)


def argument(*flags: str, **kwargs: object) -> ArgumentAdder:
    """Return a function that adds the given ``argparse`` argument to a parser."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def command(*arguments: ArgumentAdder) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Command) -> Command:
        COMMANDS.append((handler, arguments))
        return handler

    return register


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _key_value_argument(flag: str, help_text: str) -> ArgumentAdder:
    return argument(
        flag, type=_pair, action="append", default=[], metavar="K=V", help=help_text
    )


def _size_limit_argument(default: float) -> ArgumentAdder:
    help_text = "archive everything beyond this size if nothing is old; 0: no limit"
    return argument("--size-limit-mb", type=float, default=default, help=help_text)


def _start_argument(default: str | None) -> ArgumentAdder:
    starting_offsets = ["earliest", "latest"]
    return argument(
        "--start", choices=starting_offsets, default=default, help="on a first run"
    )


def _topic_source(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--topic-folder", metavar="PATH", help="Parquet folder used as the topic"
    )


STORE_ARG = argument(
    "--store", required=True, metavar="PATH", help="root folder of the tables"
)
RUN_DATE_ARG = argument(
    "--run-date", type=date.fromisoformat, help="default: today in UTC"
)
RETENTION_ARG = argument(
    "--retention-days", type=int, default=ArchivePolicy.retention_days
)
TOPIC_ARGS = (
    _topic_source,
    argument(
        "--topic", default=DEFAULT_TOPIC, help="topic name, part of every document id"
    ),
    _key_value_argument(
        "--topic-option", "option for Spark's source, such as maxOffsetsPerTrigger"
    ),
)
TRIGGER_ARGS = (
    argument(
        "--every",
        default=EVERY_5_SECONDS["processingTime"],
        help="time between batches",
    ),
    argument(
        "--drain",
        action="store_true",
        help="stop once all present messages are processed",
    ),
    argument("--timeout", type=float, metavar="SECONDS", help="stop after this time"),
)
POLICY_ARGS = (
    RUN_DATE_ARG,
    argument(
        "--run-id", help="a retry with the id of the last finished run does nothing"
    ),
    RETENTION_ARG,
    argument(
        "--purge",
        action="store_true",
        help="drop archived rows instead of flagging them",
    ),
    argument(
        "--retake-flagged", action="store_true", help="summarise flagged rows again"
    ),
    argument(
        "--search-whole-archive",
        action="store_true",
        help="seek repeats under all dates",
    ),
)
COLLECTION_ARGS = (
    _key_value_argument(
        "--collection", "connector option that leads to a document collection"
    ),
    argument(
        "--connector",
        default="mongodb",
        help="Spark data source, or files for no database",
    ),
)
KEEP_CHOICES = ["all", "sound", "distinct"]
DATE_RANGE_ARGS = (
    argument("first", type=date.fromisoformat),
    argument("last", type=date.fromisoformat),
)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _store(options: Namespace) -> Store:
    return Store(_spark(), options.store)


def _run_date(options: Namespace) -> date:
    return options.run_date or datetime.now(UTC).date()


def _build_topic(options: Namespace) -> Topic:
    topic_args = (options.topic, dict(options.topic_option))
    if options.kafka:
        return KafkaTopic(_spark(), options.kafka, *topic_args)
    return FolderTopic(_spark(), options.topic_folder, *topic_args)


def _build_trigger(options: Namespace) -> Trigger:
    return AVAILABLE_NOW if options.drain else {"processingTime": options.every}


def _open_collection(options: Namespace) -> DocumentCollection:
    return open_collection(_spark(), dict(options.collection), options.connector)


def _open_database(options: Namespace) -> DocumentCollection:
    if not any("{collection}" in value for _, value in options.collection):
        raise SystemExit(
            "Name the whole database, with --collection collection={collection}"
        )
    return _open_collection(options)


def _policy(options: Namespace) -> ArchivePolicy:
    return ArchivePolicy(
        retention_days=options.retention_days,
        size_limit_mb=options.size_limit_mb or None,
        skip_flagged=not options.retake_flagged,
        purge=options.purge,
        search_whole_archive=options.search_whole_archive,
    )


@command(
    STORE_ARG,
    *TOPIC_ARGS,
    *TRIGGER_ARGS,
    *COLLECTION_ARGS,
    _start_argument("earliest"),
    argument("--keep", choices=KEEP_CHOICES, default="all"),
    argument("--checkpoint", metavar="PATH", help="default: inside the store"),
)
def ingest(options: Namespace) -> None:
    """Stream the topic into the live table or a document collection.

    --keep selects all messages (all), valid messages with the rest quarantined (sound), or
    deduplicated messages (distinct).
    """
    store = _store(options)
    topic = _build_topic(options)
    trigger = _build_trigger(options)
    checkpoint = options.checkpoint or store.checkpoint("ingest")
    sink = _open_collection(options) if options.collection else store.live
    if options.keep == "distinct":
        stream = ingests.start_deduplicating_ingest(
            topic, sink, checkpoint, trigger, options.start
        )
    elif options.keep == "sound":
        stream = ingests.start_validating_ingest(
            topic, sink, store.quarantine, checkpoint, trigger, options.start
        )
    else:
        stream = ingests.start_ingest(topic, sink, checkpoint, trigger, options.start)
    run_until_done(stream, options.timeout)


@command(
    argument("name", choices=VIEWS),
    STORE_ARG,
    *TOPIC_ARGS,
    *TRIGGER_ARGS,
    _start_argument(None),
)
def view(options: Namespace) -> None:
    """Maintain a materialized view in the store by streaming from the topic."""
    streaming_view = VIEWS[options.name](_store(options))
    run_until_done(
        streaming_view.start(
            _build_topic(options), _build_trigger(options), options.start
        ),
        options.timeout,
    )


@command(STORE_ARG, *POLICY_ARGS, _size_limit_argument(SIZE_LIMIT_MB), *COLLECTION_ARGS)
def archive(options: Namespace) -> None:
    """Archive, summarise and flag expired orders from the live table or a database."""
    store = _store(options)
    run_date = _run_date(options)
    policy = _policy(options)
    if options.collection:
        report = archive_collection(
            _open_database(options), store.archive, run_date, policy
        )
    else:
        report = archiving.run_archive(store, run_date, policy, options.run_id)
        combine_small_writes(store)
    print(report or "Already finished")


@command(STORE_ARG, *TOPIC_ARGS, *POLICY_ARGS, _size_limit_argument(0))
def cycle(options: Namespace) -> None:
    """Ingest new messages since the last cycle, then archive. Intended to run hourly."""
    topic = _build_topic(options)
    store = _store(options)
    policy = _policy(options)
    run_maintenance_cycle(
        topic, store, _run_date(options), policy, options.run_id, restart=None
    )


@command(
    STORE_ARG,
    argument("--rescue", action="store_true", help="first archive what is missing"),
)
def purge(options: Namespace) -> None:
    """Delete live orders flagged as archived and print the number deleted."""
    store = _store(options)
    if options.rescue:
        repairs.archive_missing_flagged_rows(store)
    print(archiving.purge_flagged(store.live))


@command(STORE_ARG, RUN_DATE_ARG, RETENTION_ARG, *COLLECTION_ARGS)
def maintain_database(options: Namespace) -> None:
    """Archive, summarise and delete a document database's expired orders and refresh its panels."""
    store = _store(options)
    policy = ArchivePolicy(options.retention_days)
    database = _open_database(options)
    run_date = _run_date(options)
    print(maintain_collections(database, store.archive, store.panels, run_date, policy))


@command(argument("cutoff", type=date.fromisoformat), STORE_ARG)
def erase_dormant(options: Namespace) -> None:
    """Erase accounts created before the cutoff with no orders since, and unlink their orders."""
    print(erasure.erase_dormant_users(_store(options), options.cutoff))


@command(argument("fields", type=_pair, nargs="+", metavar="PATH=TYPE"), STORE_ARG)
def add_fields(options: Namespace) -> None:
    """Keep more message fields, such as order.coupon=string, from the ingest's next start on."""
    _store(options).add_document_fields(dict(options.fields))


@command(
    argument("path", help="folder with orders*, users* and so on"),
    STORE_ARG,
    RUN_DATE_ARG,
    RETENTION_ARG,
)
def load_shop(options: Namespace) -> None:
    """Onboard a new shop: load its CSV files, archive expired orders and populate the dashboard."""
    store = _store(options)
    run_date = _run_date(options)
    print(load_shop_files(store, options.path, run_date, options.retention_days))


@command(*DATE_RANGE_ARGS, STORE_ARG)
def restore(options: Namespace) -> None:
    """Restore archived orders in a date range to the live table."""
    store = _store(options)
    documents = store.archive.read_range(options.first, options.last)
    archiving.restore_orders(store.live, documents, options.first, options.last)


@command(
    STORE_ARG,
    argument("--dates", type=date.fromisoformat, nargs="+", help="default: all"),
)
def compact(options: Namespace) -> None:
    """Compact archive date partitions that have duplicate rows or many small files."""
    compaction.compact_archive(_store(options).archive, options.dates)


@command(STORE_ARG, *COLLECTION_ARGS)
def dashboard(options: Namespace) -> None:
    """Recompute the six dashboard panels from the store or a database, replacing the old ones."""
    store = _store(options)
    if options.collection:
        refresh_dashboard(_open_database(options).read, store.panels)
    else:
        StoreDashboard(store).refresh()


@command(STORE_ARG, *TRIGGER_ARGS)
def live_dashboard(options: Namespace) -> None:
    """Continuously refresh the stored dashboard panels as their source tables change."""
    run_until_done(
        start_dashboard_refresh(_store(options), _build_trigger(options)),
        options.timeout,
    )


@command(
    STORE_ARG,
    argument("--from-archive", action="store_true", help="merge the archive instead"),
)
def daily_totals(options: Namespace) -> None:
    """Merge live orders that have not been counted yet into the daily totals table."""
    store = _store(options)
    if options.from_archive:
        orders = history.archived_orders(store.archive.read())
    else:
        orders = order_facts(store.live.read().withColumn("order_date", order_date()))
    DailyTotals(store).merge(orders)


@command(STORE_ARG, RUN_DATE_ARG)
def rebuild_summaries(options: Namespace) -> None:
    """Reconcile the archive with the archived flags and recompute the summaries."""
    repairs.rebuild_summaries(_store(options), _run_date(options))


@command(STORE_ARG)
def replay_quarantine(options: Namespace) -> None:
    """Reingest orders quarantined only for quoted numbers and print the count."""
    print(repairs.replay_quarantine(_store(options)))


@command(
    argument("before", type=datetime.fromisoformat, help="UTC time"),
    STORE_ARG,
    *TOPIC_ARGS,
    argument(
        "--keep", choices=KEEP_CHOICES, help="default: as the store's ingest does"
    ),
)
def backfill(options: Namespace) -> None:
    """Backfill messages from before the given time that ingestion has skipped."""
    repairs.backfill(
        _build_topic(options), _store(options), options.before, options.keep
    )


@command(
    argument("data_dir"),
    argument("tables", nargs="+", choices=schemas.TABLES),
    STORE_ARG,
)
def adopt(options: Namespace) -> None:
    """Initialise store tables from NAME.parquet snapshots, which must remain in place."""
    store = _store(options)
    for name in options.tables:
        store.copy_table(options.data_dir, name)


@command(
    argument("path"),
    argument("--format", choices=["csv", "json"], default="csv"),
    STORE_ARG,
)
def import_orders(options: Namespace) -> None:
    """Import orders into the live table from CSV files with JSON cells or from a JSON export."""
    if options.format == "json":
        imports.import_order_json(_store(options), options.path)
    else:
        print(imports.import_order_files(_store(options), options.path))


@command(argument("name", choices=IMPORTABLE_TABLES), STORE_ARG, *COLLECTION_ARGS)
def import_collection(options: Namespace) -> None:
    """Import a table from a document collection or its exported files."""
    imports.import_collection(_store(options), options.name, _open_collection(options))


@command(argument("name", choices=schemas.DIMENSIONS), argument("path"), STORE_ARG)
def load_dimension(options: Namespace) -> None:
    """Upsert CSV files into a dimension table."""
    print(
        imports.load_dimension_files(
            _store(options), options.name, options.path
        ).records
    )


@command(
    argument("path"),
    argument("--format", choices=["csv", "json"], default="csv"),
    STORE_ARG,
)
def export_orders(options: Namespace) -> None:
    """Write the live orders to a new folder."""
    write_orders = (
        files.write_orders_json if options.format == "json" else files.write_orders_csv
    )
    write_orders(_store(options).read(LIVE), options.path)


@command(argument("name", choices=schemas.DIMENSIONS), argument("path"), STORE_ARG)
def export_dimension(options: Namespace) -> None:
    """Write a dimension table to a new folder as CSV."""
    files.write_dimension_csv(_store(options).read(options.name), options.path)


@command(argument("path"), STORE_ARG)
def export_sales(options: Namespace) -> None:
    """Write all order lines with their dimensions to a new Parquet folder, for BI tools."""
    export_sales_table(_spark(), options.store, options.path)


@command(*DATE_RANGE_ARGS, STORE_ARG, *TOPIC_ARGS)
def publish(options: Namespace) -> None:
    """Republish each archived order in a date range to a topic, in the producer's format."""
    documents = _store(options).archive.read_range(options.first, options.last)
    _build_topic(options).publish(
        encode_documents(history.deduplicate_documents(documents))
    )


@command(
    STORE_ARG,
    argument("--hours", type=float, default=0, help="how long they have been unused"),
)
def obsolete(options: Namespace) -> None:
    """Print the paths that are no longer referenced by any table.

    They can be deleted in the listed order while jobs are running, provided every job and batch
    finishes in less than --hours.
    """
    for path in _store(options).obsolete(timedelta(hours=options.hours)):
        print(path)


@command()
def queries(options: Namespace) -> None:
    """List the predefined queries."""
    for name, plan in all_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


@command(
    argument("name", choices=all_plans(), metavar="NAME"),
    argument("data_dir", help="a store, or a folder of NAME.parquet snapshots"),
    _key_value_argument("--set", "parameter of the query, such as today=2025-05-01"),
    argument(
        "--output",
        metavar="PATH",
        help="new Parquet folder; default: show the first rows",
    ),
)
def query(options: Namespace) -> None:
    """Run a predefined query."""
    plan = all_plans()[options.name]
    parameters = {}
    for name, raw_value in options.set:
        if name not in (plan.__kwdefaults__ or {}):
            raise SystemExit(f"{options.name} has no parameter {name}")
        param_type = plan.__annotations__[name]
        parameters[name] = (
            param_type.fromisoformat(raw_value)
            if issubclass(param_type, date)
            else param_type(raw_value)
        )
    result = plan(_spark(), options.data_dir, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, argument_adders in COMMANDS:
        name = handler.__name__.replace("_", "-")
        help_text = inspect.getdoc(handler)
        command_parser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command_parser.set_defaults(run=handler)
        for add_argument in argument_adders:
            add_argument(command_parser)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)
    options.run(options)
