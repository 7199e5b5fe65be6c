"""Readers and writers for Parquet tables stored as ``<folder>/<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rarescore.session import run_concurrently


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a folder."""
    return spark.read.parquet(table_path(folder, name))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new table and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> list[DataFrame]:
    """Write new tables concurrently and return DataFrames backed by the written files."""
    write_actions = (
        partial(write_table, df, folder, name) for name, df in tables.items()
    )
    return run_concurrently(spark, write_actions)


def repartition_if_needed(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan across all cores if its splits would occupy at most half of them.

    Sparse rows compress so well that a single split can be expensive to process. Large inputs have
    more splits than cores and are returned unchanged, without a shuffle.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_splits = scan_df.select(*keys).rdd.getNumPartitions()
    return scan_df if 2 * n_splits > n_cores else scan_df.repartition(n_cores, *keys)
