"""Backfilling an incremental job from a stored table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rarescore.session import new_scratch_path
from rarescore.sources import files
from rarescore.streaming.sinks import catch_up

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, key: Column | str, n_batches: int = DEFAULT_BATCHES
) -> list[str]:
    """Hash-partition rows by key into scratch Parquet folders and return their paths."""
    spark = df.sparkSession
    folder = new_scratch_path(spark)
    batch_index = F.pmod(F.xxhash64(key), F.lit(n_batches))
    df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(folder)
    partition_names = [
        name for name in files.list_names(spark, folder) if name.startswith("batch=")
    ]
    if not partition_names:
        partition_names = ["empty"]
        df.write.parquet(f"{folder}/empty")
    return [f"{folder}/{name}" for name in partition_names]


def replay(
    df: DataFrame,
    key: Column | str,
    job: Callable[[DataFrame], Sequence[DataStreamWriter]],
    n_batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay a table through a streaming job in batches, restarting the job for each batch."""
    spark = df.sparkSession
    landing_path = new_scratch_path(spark)
    writers = None
    for batch_index, batch_path in enumerate(split_into_batches(df, key, n_batches)):
        files.move(spark, batch_path, f"{landing_path}/{batch_index}")
        if writers is None:
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            writers = job(reader.parquet(landing_path))
        catch_up(writers)
