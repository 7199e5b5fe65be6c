"""Probability calibration by isotonic regression, for many models at once.

A *calibration* table maps selected values of each group's ``score`` to a ``probability``, with
linear interpolation between them and constant extrapolation beyond. Pooling adjacent violators
gives the same fit in any order, so each task pools its own score range, and only the few remaining
blocks are shuffled and merged per group.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.operators.evaluation import score_histogram
from rarescore.operators.joins import lookup_join


def fit_calibration(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing isotonic regression of ``target`` on ``score`` for each group."""
    points = score_histogram(labelled, by).selectExpr(
        *by, "score AS low", "score AS high", "n_pos", "n_pos + n_neg AS n_rows"
    )
    partially_pooled = _pool_adjacent_violators(
        points.repartitionByRange(*by, "low"), by
    )
    return _pool_adjacent_violators(partially_pooled.repartition(*by), by).selectExpr(
        *by,
        "explode(array_distinct(array(low, high))) AS score",
        "n_pos / n_rows AS probability",
    )


def apply_calibration(
    scores: DataFrame, calibration: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each score's ``probability``, which is null for groups missing from ``calibration``."""
    knots = F.sort_array(F.collect_list(F.struct("score", "probability"))).alias(
        "knots"
    )
    curves = calibration.groupBy(*by).agg(knots)
    curves = curves.selectExpr(*by, "knots.score AS _xs", "knots.probability AS _ys")
    max_knots = curves.agg(F.max(F.size("_xs"))).first()[0] or 0
    # Binary search for ``_at``, the index of the last knot at or below the score, or 0 if none is.
    indexed = lookup_join(scores, curves, by, spread_by="id", how="left").withColumn(
        "_at", F.lit(0)
    )
    for power in reversed(range(max_knots.bit_length())):
        stride = f"if(get(_xs, _at + {2**power}) <= score, {2**power}, 0)"
        indexed = indexed.withColumn("_at", F.expr(f"_at + {stride}"))
    x0, x1, y0, y1 = (
        F.get(name, F.col("_at") + n) for name in ("_xs", "_ys") for n in (0, 1)
    )
    delta_y = (y1 - y0) * F.greatest(F.col("score") - x0, F.lit(0.0)) / (x1 - x0)
    probability = F.least(y0 + F.coalesce(delta_y, F.lit(0.0)), y1)
    return indexed.select(*scores.columns, probability.alias("probability"))


def _pool_adjacent_violators(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge adjacent blocks per partition and group until positive rates strictly increase."""

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[dict] = []
        for batch in batches:
            for block in batch.to_pylist():
                while stack and _violates_monotonicity(stack[-1], block, by):
                    prev = stack.pop()
                    block["low"] = prev["low"]
                    block["n_pos"] += prev["n_pos"]
                    block["n_rows"] += prev["n_rows"]
                stack.append(block)
        if stack:
            yield pa.RecordBatch.from_pylist(stack, batch.schema)

    return blocks.sortWithinPartitions(*by, "low").mapInArrow(
        pool_partition, blocks.schema
    )


def _violates_monotonicity(prev: dict, curr: dict, by: Sequence[str]) -> bool:
    is_same_group = all(prev[name] == curr[name] for name in by)
    return (
        is_same_group
        and prev["n_pos"] * curr["n_rows"] >= curr["n_pos"] * prev["n_rows"]
    )
