"""Running totals that scale to arbitrarily large groups.

A window partitioned by group would process each group in a single task. Instead, rows are
range-partitioned into *slices* of roughly equal size. Each slice is summed independently, and only
the slice subtotals are combined per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarescore.operators.joins import lookup_join
from rarescore.session import checkpoint


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``_slice``, a range partition id that is non-decreasing over ``order_cols`` per group.

    Range boundaries are sampled, so a plan must use the result only once or checkpoint it.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )


def sum_within_slice(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> Column:
    """Return a column's running sum within each group and slice, including the current row."""
    slice_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    return F.sum(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sum_before_slice(subtotal_col: str, group_cols: Sequence[str]) -> Column:
    """Sum a column over the group's preceding slices. Expects one row per group and slice."""
    return F.sum(subtotal_col).over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col(subtotal_col)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``running_<value>`` and the sum ``total_<value>`` per group.

    ``order_cols`` must uniquely identify each row within a group.
    """
    sliced_df = checkpoint(assign_range_slices(df, group_cols, order_cols))
    # A struct key makes the join null-safe for the grouping columns.
    join_key = F.struct("_slice", *group_cols).alias("_key")
    subtotals_df = sliced_df.groupBy("_slice", *group_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = subtotals_df.select(
        join_key,
        *(
            sum_before_slice(name, group_cols).alias(f"running_{name}")
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"total_{name}")
            for name in value_cols
        ),
    )
    running_exprs = {
        f"running_{name}": F.col(f"running_{name}")
        + sum_within_slice(name, group_cols, order_cols)
        for name in value_cols
    }
    joined_df = lookup_join(
        sliced_df.select("*", join_key), offsets_df, ["_key"], spread_by="_slice"
    )
    return joined_df.withColumns(running_exprs).drop("_key", "_slice")


def carry_forward(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    step_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute each item's cumulative sums at every step of its group, from its first step onward.

    ``df`` must have at most one row per group, item and step. Steps should be low-cardinality, such
    as sampling rounds or weeks, while items can be high-cardinality, such as customers. Sums are
    forward-filled across steps where an item has no row.
    """
    steps_df = df.select(*group_cols, step_col).distinct()
    steps_df = steps_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(step_col)).alias("_steps")
    )
    item_window = Window.partitionBy(*group_cols, item_col).orderBy(step_col)
    cumulative_df = df.select(
        *group_cols,
        item_col,
        F.col(step_col).alias("_from"),
        F.lead(step_col).over(item_window).alias("_until"),
        *(F.sum(name).over(item_window).alias(name) for name in value_cols),
    )
    start = F.array_position("_steps", F.col("_from"))
    stop = F.coalesce(F.array_position("_steps", F.col("_until")), F.size("_steps") + 1)
    fill_steps = F.slice("_steps", start.cast("int"), (stop - start).cast("int"))
    return lookup_join(cumulative_df, steps_df, group_cols, spread_by=item_col).select(
        *group_cols, item_col, F.explode(fill_steps).alias(step_col), *value_cols
    )
