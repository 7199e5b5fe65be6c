"""Line numbering for text files read in parallel across input splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarescore.operators.joins import lookup_join
from rarescore.session import checkpoint


def with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming file scan."""
    return scan_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split_start",
    )


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to the unshuffled output of ``with_split_metadata``.

    Rows are numbered within each input split, then offset using the splits' cumulative row counts.
    """
    split_keys = ["_file", "_split_start"]
    indexed_df = checkpoint(
        scan_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("n_rows"), F.max("_serial").alias("last")
    )
    last_line_no = F.sum("n_rows").over(
        Window.partitionBy("_file").orderBy("_split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (last_line_no - F.col("last")).alias("_offset")
    )
    return (
        lookup_join(indexed_df, offsets_df, split_keys, spread_by="_serial")
        .withColumn("line_no", F.col("_serial") + F.col("_offset"))
        .drop(*split_keys, "_serial", "_offset")
    )
