"""Keep the stored dashboard in sync with the store's tables."""

from pyspark.sql.streaming import StreamingQuery

from orderflow.jobs.dashboard import StoreDashboard
from orderflow.session import create_scratch_folder
from orderflow.sources.store import Store
from orderflow.streaming.runner import EVERY_5_SECONDS, Trigger


def start_dashboard_refresh(
    store: Store, trigger: Trigger = EVERY_5_SECONDS
) -> StreamingQuery:
    """Refresh the panels on each trigger if any of their source tables has changed.

    Unlike the streaming views of the topic, this also picks up imports and purges.
    """
    dashboard = StoreDashboard(store)
    ticks = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = ticks.writeStream.foreachBatch(
        lambda _batch, _batch_id: dashboard.refresh()
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=create_scratch_folder(store.spark)
    )
