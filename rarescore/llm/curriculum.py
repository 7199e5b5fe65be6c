"""Mix data sources by weights that vary over the course of training, using only Spark SQL.

A *schedule* defines a source's ``weights`` at evenly spaced knots from the start of training (time
0) to the end (time 1), with linear interpolation in between. Its integral determines how many words
the source contributes, and its cumulative integral determines the demand up to any given time. Each
source's documents are put in a random order that repeats every epoch, and each document is placed
at the time when the cumulative demand reaches its midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.llm.documents import WORD, wrap_in_struct
from rarescore.operators.ranking import running_totals
from rarescore.session import checkpoint, get_shuffle_partitions

# Split each source into this many buckets per shuffle partition to avoid skew from large sources.
BUCKETS_PER_PARTITION = 8


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the training positions of each row of ``docs``, sorted by first use, unused rows last.

    The word budget is ``volume`` times the total word count, split between sources in proportion to
    the integrals of their ``schedules``. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources by weight. A source deviates from its
    target by at most half a document.

    The result contains ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, and ``positions``, with one entry for each time the document is sampled.

    A null source is treated like any other. Sources without a schedule are never sampled, nor are
    null or blank texts, which have size 0. Long texts are never truncated. Duplicate rows and rows
    with a null id each count as a document, and position ties are broken by id. Other columns are
    ignored, and empty input returns an empty result. The plan is deterministic for a given seed,
    regardless of partitioning.
    """
    sized_docs = checkpoint(docs.select("doc_id", *_planning_columns(seed)))
    positioned = _assign_positions(sized_docs, schedules, volume, max_epochs)
    plan = positioned.select(
        "doc_id", "origin.source", "size", "source_size", "target", "positions"
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, repeated and ordered according to ``plan_curriculum``."""
    positioned = _assign_positions(
        wrap_in_struct(docs, *_planning_columns(seed)), schedules, volume, max_epochs
    )
    samples = positioned.select("row", F.explode("positions").alias("position"))
    return samples.orderBy("position", "row.doc_id").select("row.*")


def assign_schedules_round_robin(
    docs: DataFrame, rotation: list[list[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    ranked = running_totals(sources, [], [F.asc_nulls_last("source")], ["one"])
    schedule_index = ((F.col("running_one") - 1) % len(rotation)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(rotation), schedule_index).alias("weights")
    )


def _planning_columns(seed: int) -> list[Column]:
    """Return a null-safe source join key, the word count, and a seeded random sort key."""
    return [
        F.struct("source").alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    ]


def _assign_positions(
    sized_docs: DataFrame, schedules: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions``, shuffling the rows once."""
    if volume < 0 or max_epochs < 1:
        raise SettingsError(
            "the volume must not be negative, and max_epochs at least 1"
        )
    n_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(sized_docs.sparkSession)
    bucketed = sized_docs.withColumn(
        "bucket", F.shiftright("lot", 64 - n_buckets.bit_length())
    )
    bucket_sizes = checkpoint(
        bucketed.groupBy("origin", "bucket").agg(F.sum("size").alias("words"))
    )
    sources = bucket_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources = sources.join(_integrate_schedules(schedules), "origin", "left")
    sources = _with_targets(sources, volume, max_epochs)
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - F.col("words")
    offsets = bucket_sizes.withColumn("earlier", bucket_offset).join(sources, "origin")

    bucket_window = Window.partitionBy("origin", "bucket").orderBy("lot")
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = bucketed.join(offsets, ["origin", "bucket"])
    positioned = positioned.withColumn(
        "middle", F.col("earlier") + running_size - F.col("size") / 2
    )
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    demands = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    within_target = F.filter(
        demands, lambda words: (words < F.col("target")) & (F.col("size") > 0)
    )
    return positioned.withColumn(
        "positions", F.transform(within_target, _invert_cumulative_demand)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative integral at each knot, and ``weight``, the total integral."""
    is_valid = (
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    validation = schedules.groupBy("source").agg(
        F.expr(f"count(*) = 1 AND every({is_valid}) AS sound")
    )
    if invalid_row := validation.filter("sound IS NOT TRUE").first():
        raise SettingsError(
            f"{invalid_row.source!r} needs one schedule of finite weights from 0 up"
        )
    knots = schedules.selectExpr(
        "struct(source) AS origin",
        "CAST(if(size(weights) = 1, weights || weights, weights) AS array<double>) AS weights",
    )
    areas_sql = """aggregate(sequence(1, size(weights) - 1), array(0D), (sums, knot) -> sums || array(
                   sums[knot - 1]
                   + (weights[knot - 1] + weights[knot]) / 2 / (size(weights) - 1)))"""
    return knots.selectExpr("*", f"{areas_sql} AS areas").selectExpr(
        "*", "array_max(areas) AS weight"
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a shared level, up to its cap.

    Sources saturate in order of their cap-to-weight ratio. Assuming that only the first k sources
    are saturated never overestimates the level, so the true level is the maximum over all k.
    """
    sources = checkpoint(
        sources.fillna({"weight": 0.0}).withColumn(
            "cap", max_epochs * F.col("source_size")
        )
    )
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter("weight > 0").selectExpr("*", "cap / weight AS brim")
    cumulative = running_totals(
        weighted, [], [F.desc("brim"), "origin"], ["cap", "weight"]
    )
    candidate_levels = (budget - (F.col("total_cap") - F.col("running_cap"))) / F.col(
        "running_weight"
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn("target", F.least("cap", level * F.col("weight")))


def _invert_cumulative_demand(words: Column) -> Column:
    """Return the time when a source's piecewise quadratic cumulative demand reaches ``words``."""
    area = words / F.col("target") * F.col("weight")
    n_segments = F.size("weights") - 1
    segment = F.size(F.filter("areas", lambda knot_area: knot_area < area)) - 1
    remainder = (area - F.get("areas", segment)) * n_segments
    start_weight = F.get("weights", segment)
    end_weight = F.get("weights", segment + 1)
    weight = F.sqrt(
        F.greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * remainder,
            F.lit(0.0),
        )
    )
    return (segment + 2 * remainder / (start_weight + weight)) / n_segments
