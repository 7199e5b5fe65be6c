"""Class balance reports and deterministic sampling with replacement to correct imbalance.

A sample is represented by a per-row ``draws`` count derived from the row id, seed and round.
Sampling therefore needs no shuffle and is reproducible across runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.errors import InputError, SettingsError
from rarescore.functions.draws import poisson_draw
from rarescore.functions.expressions import class_count_aggregates, has_label

DEFAULT_SEED = 42


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the positive (target 1) and negative (target 0) classes."""

    n_pos: int
    n_neg: int

    @property
    def missing(self) -> list[int]:
        """Return the target values that have no rows."""
        return [
            target
            for target, n_rows in enumerate((self.n_neg, self.n_pos))
            if not n_rows
        ]

    def require_both(self) -> "ClassCounts":
        """Return ``self``, or raise ``InputError`` if either class is empty."""
        if self.missing:
            raise InputError(
                f"a class is missing: the usable training rows are {self.n_pos} positives"
                f" and {self.n_neg} negatives"
            )
        return self

    def fraction(self, multiplier: float) -> float:
        """Return the negative-class sampling fraction for ``multiplier`` negatives per positive."""
        return multiplier * self.n_pos / self.n_neg if self.n_neg else 0.0

    def sample_size(self, multiplier: float) -> float:
        """Return the expected size of a sample with ``multiplier`` negatives per positive."""
        return self.n_pos * (1 + multiplier)


def count_classes(rows: DataFrame) -> ClassCounts:
    """Count both classes in one pass."""
    return ClassCounts(*rows.agg(*class_count_aggregates()).first())


def balance_report(rows: DataFrame, multiplier: float = 5) -> DataFrame:
    """Report the ratio of positives to all other rows, and the resulting sampling fraction."""
    counts_df = rows.selectExpr(
        "count_if(target = 1) AS n_pos",
        "count_if(NOT target <=> 1) AS n_neg",
        "count_if(target IS NULL OR target NOT IN (0, 1)) AS n_stray",
    )
    ratio = F.try_divide("n_pos", "n_neg")
    return counts_df.withColumns({"ratio": ratio, "fraction": ratio * multiplier})


def undersampling_draws(fraction: float, seed: int, round_no: int = 0) -> Column:
    """Return each row's draw count: 1 for positives and Poisson(``fraction``) for negatives."""
    return F.when(F.expr("target = 1"), 1).otherwise(
        poisson_draw(fraction, seed, round_no)
    )


def draws_by_round(fraction: float, seed: int, rounds: int) -> Column:
    """Return an array of draw counts, one per independent undersampling round."""
    if rounds < 1:
        raise SettingsError(f"rounds must be at least 1, got {rounds}")
    return F.array(
        *(undersampling_draws(fraction, seed, round_no) for round_no in range(rounds))
    )


def bootstrap(
    rows: DataFrame, fraction: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``draws`` column with a Poisson(``fraction``) count for every row."""
    return rows.withColumn("draws", poisson_draw(fraction, seed))


def rebalance(
    rows: DataFrame, multiplier: float = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return labelled rows with ``draws`` targeting about ``multiplier`` negatives per positive."""
    fraction = count_classes(rows).require_both().fraction(multiplier)
    return rows.filter(has_label()).withColumn(
        "draws", undersampling_draws(fraction, seed)
    )


def rebalance_rounds(
    rows: DataFrame, rounds: int = 20, multiplier: float = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Explode each labelled row into one row per ``round_no``, with that round's ``draws``."""
    fraction = count_classes(rows).require_both().fraction(multiplier)
    round_draws = F.posexplode(draws_by_round(fraction, seed, rounds)).alias(
        "round_no", "draws"
    )
    return rows.filter(has_label()).select("*", round_draws)


def replicate_rows(rows: DataFrame, draws_col: Column | str = "draws") -> DataFrame:
    """Build the sample by repeating each row according to its draw count."""
    copies = F.explode(F.array_repeat(F.lit(True), draws_col))
    return rows.withColumn("_copy", copies).drop("_copy", "draws")


def coverage_by_round(
    rows: DataFrame, rounds: int = 20, multiplier: float = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the negative draws per round and the cumulative distinct negatives sampled."""
    fraction = count_classes(rows).fraction(multiplier)
    negatives_df = rows.filter("target = 0").select(
        draws_by_round(fraction, seed, rounds).alias("all")
    )
    return (
        negatives_df.selectExpr(
            "all", "array_position(transform(all, n -> n > 0), true) - 1 AS first"
        )
        .selectExpr("first", "posexplode(all) AS (round_no, draws)")
        .groupBy("round_no")
        .agg(
            F.expr("count(*) AS n_neg"),
            F.expr("sum(draws) AS n_draws"),
            F.expr("count_if(first BETWEEN 0 AND round_no) AS n_seen"),
        )
    )
