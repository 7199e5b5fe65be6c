"""Score files: headerless ``id,score`` CSV sorted by id, with one folder per score set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.session import scratch_folder
from rarescore.sources import files
from rarescore.sources.concatenation import concatenate_parts
from rarescore.sources.lines import with_line_numbers, with_split_metadata

SCORE_SCHEMA = "id bigint, score double"


def write_scores(
    scores_df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    *,
    single_file: bool = False,
    append: bool = False,
) -> None:
    """Write scores under ``path``, partitioned by ``partition_cols``.

    Executors sort and write in parallel. Each file covers an id range, so reading a folder's files
    in name order yields sorted ids. ``single_file`` concatenates the part files for consumers that
    require one file. ``path`` must not exist unless ``append`` is set.
    """
    spark = scores_df.sparkSession
    if not append:
        files.require_new_path(spark, path)
    writer = (
        range_partition_scores(scores_df, partition_cols)
        .write.partitionBy(*partition_cols)
        .mode("append")
    )
    if not single_file:
        writer.csv(path)
        return
    with scratch_folder(spark, path) as parts_path:
        writer.option("maxRecordsPerFile", 0).csv(parts_path)
        concatenate_parts(spark, parts_path, path, depth=len(partition_cols))


def range_partition_scores(
    scores_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and sort scores by ``partition_cols`` and id."""
    output_df = scores_df.select(*partition_cols, "id", "score")
    output_df = output_df.withColumns(
        {name: F.url_encode(name) for name in _text_columns(output_df)}
    )
    return output_df.repartitionByRange(*partition_cols, "id").sortWithinPartitions(
        *partition_cols, "id"
    )


def read_scores(
    spark: SparkSession,
    path: str,
    partition_schema: str = "",
    *,
    line_numbers: bool = False,
) -> DataFrame:
    """Read score files. ``partition_schema`` is a DDL string such as ``round_no int``."""
    schema = f"{SCORE_SCHEMA}, {partition_schema}" if partition_schema else SCORE_SCHEMA
    scores_df = spark.read.csv(path, schema=schema, mode="FAILFAST")
    if line_numbers:
        scores_df = with_line_numbers(with_split_metadata(scores_df))
    # Spark reads an empty-string partition value back as null.
    return scores_df.withColumns(
        {
            name: F.url_decode(F.coalesce(name, F.lit("")))
            for name in _text_columns(scores_df)
        }
    )


def _text_columns(scores_df: DataFrame) -> list[str]:
    """Return the string columns, which need URL encoding for locale-safe partition paths."""
    return [name for name, dtype in scores_df.dtypes if dtype == "string"]
