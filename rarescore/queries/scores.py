"""Queries that aggregate, audit and export the scores stored in ``past_scores``."""

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.scores import (
    audit_rounds,
    normalize_scores,
    aggregate_rounds,
    final_scores,
    top_percent_scores,
    mean_scores,
    valid_scores,
)
from rarescore.queries.common import resolve_output_folder
from rarescore.sources.score_files import read_scores, write_scores
from rarescore.sources.tables import read_table

VALID_SCORES_SQL = """
    valid AS (
        SELECT DISTINCT model, round_no, id, probability2 AS score
        FROM past_scores WHERE probability2 BETWEEN 0 AND 1),
    final AS (SELECT model, id, round(favg(score), 9) AS score FROM valid GROUP BY model, id)"""


def average_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average scores across rounds per model and customer, ignoring invalid scores."""
    return aggregate_rounds(
        normalize_scores(read_table(spark, data_dir, "past_scores"))
    )


AVERAGE_ROUNDS_SQL = f"""
    WITH {VALID_SCORES_SQL}
    SELECT model, id, count(score)::INT AS n_rounds, avg(score) AS score,
           min(valid.score) AS min_score, max(valid.score) AS max_score
    FROM (SELECT DISTINCT model, id FROM past_scores) LEFT JOIN valid USING (model, id)
    GROUP BY model, id"""


def round_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rounds that need a rerun because of missing, duplicate or invalid scores."""
    return audit_rounds(read_table(spark, data_dir, "past_scores"))


ROUND_OUTPUT_AUDIT_SQL = """
    SELECT model, round_no, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
           any_value(n_expected) - n_ids AS n_missing,
           count(DISTINCT id) FILTER ((probability2 BETWEEN 0 AND 1) IS NOT TRUE) AS n_invalid,
           n_rows = n_ids AND n_missing = 0 AND n_invalid = 0 AS is_sound
    FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY model) AS n_expected FROM past_scores)
    GROUP BY model, round_no"""


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 5% of customers by predicted risk of dissatisfaction."""
    scores = final_scores(read_table(spark, data_dir, "past_scores"))
    return top_percent_scores(scores, ["model"], percent=5)


TOP_RISK_CUSTOMERS_SQL = f"""
    WITH {VALID_SCORES_SQL}
    SELECT model, id, row_number() OVER (PARTITION BY model ORDER BY score DESC, id) AS risk_rank,
           score
    FROM final QUALIFY risk_rank <= ceil(count(*) OVER (PARTITION BY model) / 20)"""


def score_file_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's mean scores as a single file in id order, and read the lines back."""
    output = resolve_output_folder(spark, output)
    scores = mean_scores(read_table(spark, data_dir, "past_scores"))
    write_scores(scores, output, ["model"], single_file=True)
    lines = read_scores(spark, output, "model string", line_numbers=True)
    return lines.select("model", "line_no", "id", "score")


SCORE_FILE_EXPORT_SQL = f"""
    WITH {VALID_SCORES_SQL}
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY id) AS line_no, id,
           avg(score) AS score
    FROM valid GROUP BY model, id"""


def round_folder_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid scores partitioned by model and round, and read them back as one table."""
    output = resolve_output_folder(spark, output)
    scores = valid_scores(read_table(spark, data_dir, "past_scores"))
    write_scores(scores, output, ["model", "round_no"])
    return read_scores(spark, output, "model string, round_no int").select(
        scores.columns
    )


ROUND_FOLDER_EXPORT_SQL = f"WITH {VALID_SCORES_SQL} FROM valid"
