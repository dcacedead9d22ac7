"""Run streaming queries with checkpointing."""

from pyspark.sql.streaming import DataStreamWriter

from quaywatch.sources.filesystem import join_path


def run_stream(
    writer: DataStreamWriter, root: str, name: str, every: str | None = None
) -> None:
    """Process the available data and stop, or keep running if ``every`` is a trigger interval such as '1 minute'.

    The checkpoint is stored in ``<root>/_progress/<name>``. A failed batch raises here and is retried by the next run.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", join_path(root, "_progress", name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
