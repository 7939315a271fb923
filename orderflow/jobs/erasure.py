"""Delete dormant accounts and remove their user ids from the retained orders."""

import dataclasses
import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from orderflow.functions.times import time_literal
from orderflow.operators.documents import order_facts
from orderflow.operators.joins import choose_lookup_join, anti_join
from orderflow.session import materialize
from orderflow.sources.archive import Archive
from orderflow.sources.store import Store
from orderflow.sources.table import Table

log = logging.getLogger(__name__)


class ErasureError(RuntimeError):
    """Raised when the rewritten archive files have different row counts from the originals."""


@dataclasses.dataclass(frozen=True)
class ErasureReport:
    """Counts of the accounts erased by a run and the order rows unlinked from them."""

    accounts: int = 0
    live_rows: int = 0
    archive_rows: int = 0


def find_dormant_users(
    users: DataFrame, live: DataFrame, archive: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ids of users who signed up before ``cutoff`` and have no orders on or after it.

    Users without a signup date are never considered dormant. Orders without a valid timestamp
    don't count as activity.
    """
    is_recent = col("order_time") >= time_literal(datetime.combine(cutoff, time()))
    active_users = (
        order_facts(df).filter(is_recent).select("user_id") for df in (live, archive)
    )
    candidate_users = users.filter(col("signup_date") < cutoff).select("user_id")
    return candidate_users.join(
        DataFrame.union(*active_users).distinct(), "user_id", "left_anti"
    )


def erase_dormant_users(store: Store, cutoff: date) -> ErasureReport:
    """Set ``user_id`` to null in all orders of dormant users, then delete their accounts.

    Users are selected by ``find_dormant_users``. Only the live folders and archive partitions
    containing their orders are rewritten. Accounts are deleted last, so a rerun after an
    interruption finds the same users and completes the erasure. The replaced files still identify
    these users until the paths listed by ``Store.obsolete`` are removed.
    """
    store.archive.finish_rewrites()
    users_table = store.table("users")
    version = users_table.version()
    users = users_table.read(version)
    dormant_users = materialize(
        find_dormant_users(users, store.live.read(), store.archive.read(), cutoff)
    )
    dormant_count = dormant_users.count()
    if not dormant_count:
        return ErasureReport()
    matcher = _UserOrderMatcher(dormant_users)
    report = ErasureReport(
        dormant_count,
        matcher.unlink_live(store.live),
        matcher.unlink_old(store.archive),
    )
    users_table.replace(anti_join(users, dormant_users, "user_id"), of=version)
    log.info("Erasure of users dormant since %s: %s", cutoff, report)
    return report


class _UserOrderMatcher:
    """Finds and unlinks the orders of the given users.

    Uses a broadcast join if the measured size of the user ids is small, otherwise a salted join.
    """

    def __init__(self, user_ids: DataFrame):
        self._erased = user_ids.withColumn("is_erased", lit(True))
        self._lookup = choose_lookup_join(self._erased)

    def unlink_live(self, live: Table) -> int:
        """Null out ``user_id`` in matching live orders and return the number of rows updated."""
        version = live.version()
        folder_stats = self._affected(live.read_by_folder(version), "folder").collect()
        if folder_stats:
            partial_version = dataclasses.replace(
                version, folders=[row.folder for row in folder_stats]
            )
            live.replace(self._unlinked(live.read(partial_version)), of=partial_version)
        return sum(row.linked for row in folder_stats)

    def unlink_old(self, archive: Archive) -> int:
        """Null out ``user_id`` in matching archive rows and return the number of rows updated."""
        date_stats = self._affected(archive.read(), "order_date").collect()
        expected_counts = {row.order_date: row.rows for row in date_stats}

        def verify_row_counts(rewritten: DataFrame) -> None:
            if (
                dict(rewritten.groupBy("order_date").count().collect())
                != expected_counts
            ):
                raise ErasureError(
                    f"Rows were lost or added; {archive.path} is unchanged"
                )

        if date_stats:
            archive.rewrite(expected_counts.keys(), self._unlinked, verify_row_counts)
        return sum(row.linked for row in date_stats)

    def _affected(self, documents: DataFrame, partition_column: str) -> DataFrame:
        """Return total (``rows``) and matching (``linked``) counts for partitions with matches."""
        marked = self._marked(documents.select(partition_column, "order_info.user_id"))
        count_exprs = count("*").alias("rows"), count("is_erased").alias("linked")
        return (
            marked.groupBy(partition_column).agg(*count_exprs).filter(col("linked") > 0)
        )

    def _unlinked(self, documents: DataFrame) -> DataFrame:
        marked = self._marked(documents.select("*", "order_info.user_id"))
        masked_user_id = when(col("is_erased").isNull(), col("user_id"))
        order_info = col("order_info").withField("user_id", masked_user_id)
        return marked.withColumn("order_info", order_info).select(documents.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        return self._lookup(df, self._erased, ["user_id"], "left")
