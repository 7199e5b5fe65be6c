"""Streaming jobs, backfilled from the standard tables and restarted between batches."""

from pyspark.sql import DataFrame, SparkSession

from rarescore.operators.scores import final_scores
from rarescore.plans.saved_model import fit_model, load_model
from rarescore.plans.settings import BAGGED_TREES
from rarescore.queries.codebook import activations_sql, read_stored_codebook
from rarescore.queries.common import (
    FEATURE_LIST_SQL,
    auc_sql,
    unpivot_sql,
    resolve_output_folder,
    read_wide_table,
)
from rarescore.queries.deliveries import PARSED_LINES_SQL
from rarescore.queries.duplicates import TUPLES_SQL
from rarescore.queries.evaluation import LABELLED_SCORES_SQL
from rarescore.sources.batch_store import BatchStore
from rarescore.sources.score_files import read_scores
from rarescore.sources.tables import read_table, table_path, write_table
from rarescore.streaming.ingest import ingest_lines
from rarescore.streaming.monitoring import (
    read_daily_balance,
    track_daily_balance,
    track_weekly_auc,
)
from rarescore.streaming.replay import replay
from rarescore.streaming.scoring import encode_stream, score_stream
from rarescore.streaming.training import (
    read_current_statistics,
    read_current_votes,
    track_statistics,
    track_votes,
)

# Splitting on this key puts duplicate outcomes in different batches, as in a live feed.
PLACE_IN_FILE = "_metadata.row_index"


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive, quarantine invalid lines, and return per-file counts."""
    store = BatchStore(spark, resolve_output_folder(spark, output))
    lines = read_table(spark, data_dir, "export_lines")
    replay(lines, "file_name", lambda stream: ingest_lines(stream, store))
    return store.read("ledger")


STREAM_CSV_INGEST_SQL = f"""
    WITH {PARSED_LINES_SQL}
    SELECT file_name, count(*) FILTER (status = 'loaded') AS n_loaded,
           count(*) FILTER (status <> 'loaded') AS n_quarantined,
           count(*) FILTER (target = 1) AS n_pos, count(*) FILTER (target = 0) AS n_neg
    FROM headers LEFT JOIN parsed USING (file_name) GROUP BY file_name"""


def stream_feature_variance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each feature's mean and variance, and flag constant features."""
    store = BatchStore(spark, resolve_output_folder(spark, output))
    training = read_wide_table(spark, data_dir, "training_rows")
    replay(training, "id", lambda stream: track_statistics(stream, store))
    statistics = read_current_statistics(store)
    return statistics.select("feature", "n_values", "mean", "variance", "is_constant")


STREAM_FEATURE_VARIANCE_SQL = f"""
    WITH {unpivot_sql("training_rows")}
    SELECT feature, count(v) AS n_values, favg(v) AS mean, var_samp(v) AS variance,
           count(DISTINCT v) < 2 AS is_constant
    FROM (SELECT *, if(isfinite(x), x, NULL) AS v FROM cells)
    RIGHT JOIN {FEATURE_LIST_SQL} USING (feature) GROUP BY feature"""


def stream_dedup_label_vote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a deduplicated training table with majority-vote labels."""
    store = BatchStore(spark, resolve_output_folder(spark, output))
    training = read_wide_table(spark, data_dir, "training_rows")
    replay(training, "id", lambda stream: track_votes(stream, store))
    return read_current_votes(store).selectExpr(
        "id", "_n_rows AS n_rows", "_n_pos AS n_pos", "target"
    )


STREAM_DEDUP_LABEL_VOTE_SQL = f"""
    WITH {TUPLES_SQL} SELECT id, n_rows, n_pos, vote AS target FROM votes"""


def stream_daily_class_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track class balance by answer date from a stream with late and duplicate outcomes."""
    store = BatchStore(spark, resolve_output_folder(spark, output))
    outcomes = read_table(spark, data_dir, "outcomes")
    replay(outcomes, PLACE_IN_FILE, lambda stream: track_daily_balance(stream, store))
    return read_daily_balance(store)


STREAM_DAILY_CLASS_BALANCE_SQL = """
    SELECT answered_at::DATE AS answer_date,
           count(*) FILTER (target = 1) AS n_pos, count(*) FILTER (target = 0) AS n_neg,
           count(*) - n_pos - n_neg AS n_stray,
           count(*) FILTER (received_at > answered_at + INTERVAL 24 HOURS) AS n_late,
           n_pos / nullif(n_neg, 0) AS ratio
    FROM (SELECT DISTINCT * FROM outcomes WHERE answered_at IS NOT NULL) GROUP BY answer_date"""


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the bagged trees model, then use it to score a stream of customers."""
    output = resolve_output_folder(spark, output)
    fit_model(
        spark,
        table_path(data_dir, "processed_training"),
        f"{output}/model",
        BAGGED_TREES,
    )
    model = load_model(spark, f"{output}/model")
    scoring = read_table(spark, data_dir, "processed_scoring")
    replay(scoring, "id", lambda stream: score_stream(stream, model, output))
    return read_scores(spark, f"{output}/scores")


def stream_triangle_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming customers' activation vectors to a table and return per-vector statistics."""
    output = resolve_output_folder(spark, output)
    codebook = read_stored_codebook(spark, data_dir)
    scoring = read_wide_table(spark, data_dir, "scoring_rows").select(
        "id", *codebook.dimensions
    )
    replay(scoring, "id", lambda stream: encode_stream(stream, codebook, output))
    return read_table(spark, output, "encodings").drop("activations")


STREAM_TRIANGLE_ENCODING_SQL = f"""
    WITH {activations_sql("scoring_rows")}
    SELECT id, first(centroid_id ORDER BY distance, centroid_id) AS centroid_id,
           any_value(mean_distance) AS mean_distance, max(activation) AS max_activation,
           sum(activation) AS sum_activation, (count(*) FILTER (activation > 1e-9))::INT AS n_active
    FROM activations GROUP BY id"""


def stream_roc_auc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each model's cumulative AUC by week as outcomes arrive for scored customers."""
    output = resolve_output_folder(spark, output)
    scores = write_table(
        final_scores(read_table(spark, data_dir, "past_scores")), output, "scores"
    )
    store = BatchStore(spark, f"{output}/weekly_auc")
    outcomes = read_table(spark, data_dir, "outcomes")
    replay(
        outcomes, PLACE_IN_FILE, lambda stream: track_weekly_auc(stream, scores, store)
    )
    return store.read("weeks")


STREAM_ROC_AUC_SQL = f"""
    WITH {LABELLED_SCORES_SQL},
    weeks AS (
        SELECT DISTINCT model, date_trunc('week', received_at)::DATE AS week_start FROM labelled),
    to_date AS (FROM labelled JOIN weeks USING (model) WHERE received_at < week_start + 7)
    {auc_sql("to_date", "model, week_start")}"""
