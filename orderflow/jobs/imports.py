"""Import source files. Invalid CSV lines go to the table's ``rejected_lines`` with their error."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from orderflow.operators import csv_records
from orderflow.operators.documents import order_date
from orderflow.operators.history import deduplicate_documents
from orderflow.operators.joins import anti_join
from orderflow.operators.merge import merge_actions, upsert
from orderflow.schemas import DIMENSIONS, to_wire_schema
from orderflow.session import materialize
from orderflow.sources.collection import DocumentCollection
from orderflow.sources.files import read_orders_json, read_text_lines
from orderflow.sources.store import ARCHIVE, LIVE, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecordCounts:
    """Counts of the valid and rejected records in an import."""

    valid: int
    rejected: int


@dataclass(frozen=True)
class DimensionLoadResult:
    """Result of a dimension load. ``actions`` has each loaded row's id and ``merge_action``."""

    records: RecordCounts
    actions: DataFrame


def import_documents(store: Store, documents: DataFrame) -> None:
    """Append documents whose ``doc_id`` is not yet in the live table, so retries are idempotent."""
    store.live.append(anti_join(documents, store.live.read(), "doc_id"))


def import_collection(store: Store, name: str, collection: DocumentCollection) -> None:
    """Import table ``name`` from another system, appending new orders and upserting other rows."""
    source_df = collection.read(name)
    if name == LIVE:
        import_documents(store, source_df)
    elif name == ARCHIVE:
        store.archive.append(
            anti_join(deduplicate_documents(source_df), store.archive.read(), "doc_id")
        )
    else:
        table = store.table(name)
        version = table.version()
        table.replace(
            upsert(table.read(version), source_df, source_df.columns[0]), of=version
        )


def import_order_json(store: Store, path: str) -> None:
    """Load a JSON Lines export into the live table, preserving its ids, dates and flags."""
    import_documents(
        store, read_orders_json(store.spark, path, to_wire_schema(store.live.schema))
    )


def import_order_files(store: Store, path: str) -> RecordCounts:
    """Append the orders in the CSV files at ``path`` to the live table."""
    return import_order_lines(store, read_text_lines(store.spark, path))


def import_order_lines(store: Store, lines: DataFrame) -> RecordCounts:
    """Append orders from CSV lines to the live table, skipping those already live or archived."""
    # Rebalance first: a compressed file is read by a single task, and parsing costs far more
    # than the shuffle.
    records = csv_records.parse_order_lines(lines.hint("rebalance"))
    valid_records, counts = _quarantine_invalid_records(store, LIVE, records)
    import_documents(store, _exclude_archived(store, valid_records))
    return counts


def load_dimension_files(store: Store, name: str, path: str) -> DimensionLoadResult:
    """Upsert the CSV files at ``path`` into the dimension ``name``."""
    return load_dimension_lines(store, name, read_text_lines(store.spark, path))


def load_dimension_lines(
    store: Store, name: str, lines: DataFrame
) -> DimensionLoadResult:
    """Upsert CSV lines into a dimension. The last record for each id replaces the entire row."""
    schema = DIMENSIONS[name]
    key_column = schema[0].name
    records = csv_records.parse_dimension_lines(lines, schema)
    valid_records, counts = _quarantine_invalid_records(store, name, records)
    updates = csv_records.get_latest_records(valid_records, schema)

    table = store.table(name)
    version = table.version()
    target_df = table.read(version)
    table.replace(upsert(target_df, updates, key_column), of=version)
    return DimensionLoadResult(counts, merge_actions(target_df, updates, key_column))


def _exclude_archived(store: Store, documents: DataFrame) -> DataFrame:
    """Filter out archived documents, reading only the archive partitions for their dates."""
    if not store.archive.data_paths():
        return documents
    dates = [day for (day,) in documents.select(order_date()).distinct().collect()]
    return anti_join(documents, store.archive.read(dates), "doc_id")


def _quarantine_invalid_records(
    store: Store, name: str, records: DataFrame
) -> tuple[DataFrame, RecordCounts]:
    """Write invalid records to ``rejected_lines`` and return the valid records and the counts.

    Records are materialized so they are parsed only once. Only invalid lines keep their raw text.
    """
    is_invalid = col("fault").isNotNull()
    parsed = materialize(
        records.withColumn("line_text", when(is_invalid, col("line_text")))
    )
    counts = RecordCounts(
        *parsed.agg(count_if(~is_invalid), count_if(is_invalid)).first()
    )
    if counts.rejected:
        store.rejected_lines(name).upsert(parsed.filter(is_invalid))
    log.info("Records for %s: %s", name, counts)
    return parsed.filter(~is_invalid), counts
