"""Exactly-once streaming sinks."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rarescore.sources.batch_store import BatchStore, TableChange


def to_folder(
    stream_df: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Append a stream to a directory using Spark's built-in file sink."""
    return stream_df.writeStream.format(file_format).options(
        path=path, checkpointLocation=f"{path}/_checkpoint"
    )


def to_store(
    stream_df: DataFrame,
    store: BatchStore,
    compute_changes: Callable[[DataFrame], Mapping[str, TableChange]],
) -> DataStreamWriter:
    """Commit each micro-batch's table changes exactly once, even if Spark replays the batch."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_commit = store.last_commit()
        if last_commit and last_commit["batch_id"] == batch_id:
            # A replayed batch must still run so that upstream stateful operators save their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit(compute_changes(batch_df), batch_id)

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.path}/_checkpoint")


def catch_up(writers: Iterable[DataStreamWriter]) -> None:
    """Run streaming queries concurrently until all available data is processed, then stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
