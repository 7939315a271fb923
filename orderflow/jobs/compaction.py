"""Deduplicate the archive and compact the small files created by hourly appends."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, count, xxhash64

from orderflow.operators.history import deduplicate_documents
from orderflow.session import materialize
from orderflow.sources.archive import Archive

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 8 * 2**20


class CompactionError(RuntimeError):
    """Raised when the rewritten files don't contain exactly the original documents."""


def compact_archive(
    archive: Archive, dates: Collection[date | None] | None = None
) -> DataFrame:
    """Rewrite the date partitions that contain duplicates or multiple small files.

    Checks all partitions unless ``dates`` is given. The new files are committed only after each
    partition's documents are verified. Returns ``order_date`` with the ``rows`` and ``documents``
    counts from before the rewrite.
    """
    archive.finish_rewrites()
    date_stats = materialize(_compute_date_stats(archive.read(dates)))
    stats_by_date = {row.order_date: row for row in date_stats.collect()}
    duplicate_free_dates = {
        row.order_date for row in stats_by_date.values() if row.rows == row.documents
    }
    dates_to_skip = duplicate_free_dates - _find_fragmented_dates(
        archive, duplicate_free_dates
    )
    to_compact = {
        order_date: stats_by_date[order_date]
        for order_date in stats_by_date.keys() - dates_to_skip
    }
    if to_compact:
        archive.rewrite(
            to_compact.keys(),
            change=lambda df: deduplicate_documents(df, within=["order_date"]),
            verify=lambda df: _verify_compaction(df, to_compact),
        )
    log.info("Compacted %d dates of %s", len(to_compact), archive.path)
    return date_stats.select("order_date", "rows", "documents")


def _compute_date_stats(df: DataFrame) -> DataFrame:
    """Compute the row count, distinct document count and document id checksum for each date."""
    documents = df.groupBy("order_date", "doc_id").count()
    return documents.groupBy("order_date").agg(
        F.sum("count").alias("rows"),
        count("*").alias("documents"),
        bit_xor(xxhash64("doc_id")).alias("checksum"),
    )


def _find_fragmented_dates(
    archive: Archive, dates: set[date | None]
) -> set[date | None]:
    """Return the ``dates`` that have multiple files averaging less than ``SMALL_FILE_BYTES``."""
    if not dates:
        return set()
    archived_orders = archive.read(dates)
    files = archived_orders.select(
        "order_date", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    is_fragmented = (count("*") > 1) & (avg("file_size") < SMALL_FILE_BYTES)
    fragmentation_by_date = files.groupBy("order_date").agg(is_fragmented)
    return {day for day, fragmented in fragmentation_by_date.collect() if fragmented}


def _verify_compaction(
    rewritten: DataFrame, original_stats: dict[date | None, Row]
) -> None:
    actual = {
        row.order_date: (row.rows, row.checksum)
        for row in _compute_date_stats(rewritten).collect()
    }
    expected = {
        row.order_date: (row.documents, row.checksum) for row in original_stats.values()
    }
    if actual != expected:
        mismatched_dates = {str(day) for day, _ in actual.items() ^ expected.items()}
        raise CompactionError(
            f"Documents differ on {', '.join(sorted(mismatched_dates))}; archive unchanged"
        )
