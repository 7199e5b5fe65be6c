"""Training labels, and the outcomes that arrive after customers were scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarescore.functions.expressions import has_label
from rarescore.operators.joins import lookup_join
from rarescore.operators.ranking import running_totals


def index_labels(df: DataFrame) -> DataFrame:
    """Add a zero-based ``label_index`` by descending target frequency, with ties in string order.

    Rows with a null target are dropped.
    """
    label_counts = df.filter("target IS NOT NULL").groupBy("target").count()
    order = [F.desc("count"), F.col("target").cast("string")]
    ranked = running_totals(
        label_counts.withColumn("labels", F.lit(1)), [], order, ["labels"]
    )
    label_indices = ranked.selectExpr(
        "target", "int(running_labels - 1) AS label_index"
    )
    return lookup_join(df, label_indices, ["target"], spread_by="id")


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return ``id``, ``target`` and ``eval_set``, deduplicated by customer id."""
    return outcomes.select("id", "target", "eval_set").dropDuplicates(["id"])


def known_labels(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes whose target is 0 or 1, deduplicated by customer id."""
    return distinct_outcomes(outcomes.filter(has_label()))


def label_scoring_rows(scoring: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Keep the scoring rows that have a 0/1 outcome, adding it as ``target``."""
    # Force a sort-merge join: Spark underestimates array sizes and might broadcast the packed rows.
    return scoring.join(known_labels(outcomes).drop("eval_set").hint("merge"), "id")


def attach_outcomes(scoring: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``target``, ``_status`` and ``_eval_set`` to every scoring row.

    The status is ``labelled``, ``bad_label`` or ``unanswered``; only the first has a target.
    """
    outcome_labels = distinct_outcomes(outcomes).select(
        "id",
        F.when(has_label(), F.col("target")).alias("target"),
        F.when(has_label(), "labelled").otherwise("bad_label").alias("_status"),
        F.col("eval_set").alias("_eval_set"),
    )
    joined = scoring.join(outcome_labels, "id", "left")
    return joined.withColumn("_status", F.coalesce("_status", F.lit("unanswered")))


def split_by_label(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``attach_outcomes`` into labelled training and unlabelled scoring rows."""
    df = joined.drop("_status", "_eval_set")
    return df.filter("target IS NOT NULL"), df.filter("target IS NULL").drop("target")
