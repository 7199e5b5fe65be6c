"""Queries based on customers' distances to the stored codebook's centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.expressions import class_count_aggregates, has_label
from rarescore.operators.codebook import (
    ACTIVE_ABOVE,
    Codebook,
    assign,
    codebook_table,
    list_activations,
    load_codebook,
    refine,
    filter_valid_points,
)
from rarescore.operators.scaling import fit_scaler
from rarescore.operators.statistics import (
    collect_profiles,
    describe_summaries,
    summarize,
)
from rarescore.operators.vectors import to_vectors
from rarescore.packing import pack_features
from rarescore.plans.inputs import read_pooled
from rarescore.queries.common import (
    input_paths,
    resolve_output_folder,
    read_pooled_features,
    pooled_sql,
)
from rarescore.session import checkpoint, create_small_table
from rarescore.sources.extracts import read_extract
from rarescore.sources.tables import read_table, table_path, write_table

POINT_SQL = "COLUMNS('^var1[1-8]$')"


def activations_sql(relation: str, key: str = "id") -> str:
    """Build CTEs for ``centroids`` and the per-centroid ``activations`` of ``relation``."""
    return f"""
        centroids AS (
            SELECT centroid_id, list_value(*{POINT_SQL}) AS center
            FROM codebook WHERE isfinite({POINT_SQL})),
        points AS (
            SELECT {key}, list_value(*{POINT_SQL}) AS point,
                   (SELECT list(c) FROM centroids c) AS book
            FROM {relation} WHERE isfinite({POINT_SQL})),
        activations AS (
            SELECT {key}, c.centroid_id, list_distance(point, c.center) AS distance,
                   avg(distance) OVER (PARTITION BY {key}) AS mean_distance,
                   greatest(mean_distance - distance, 0) AS activation
            FROM (SELECT {key}, point, unnest(book) AS c FROM points))"""


def read_stored_codebook(spark: SparkSession, data_dir: str) -> Codebook:
    """Load the codebook from ``data_dir``."""
    return load_codebook(read_table(spark, data_dir, "codebook"))


def refine_codebook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the stored codebook to the current customers, preserving centroid ids."""
    output = resolve_output_folder(spark, output)
    codebook = read_stored_codebook(spark, data_dir)
    points = filter_valid_points(
        read_pooled_features(spark, data_dir, codebook.dimensions), codebook
    )
    refined = refine(points, codebook)
    cluster_sizes = create_small_table(
        spark,
        zip(codebook.ids, refined.sizes, strict=True),
        "centroid_id bigint, n_rows bigint",
    )
    centroids = write_table(codebook_table(spark, refined.codebook), output, "codebook")
    return centroids.join(cluster_sizes, "centroid_id").withColumn(
        "iterations", F.lit(refined.iterations)
    )


def triangle_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and triangle activation for each customer and centroid."""
    codebook = read_stored_codebook(spark, data_dir)
    path = table_path(data_dir, "processed_scoring")
    points = filter_valid_points(
        read_extract(spark, path, features=codebook.dimensions), codebook
    )
    return list_activations(points, codebook)


TRIANGLE_ENCODING_SQL = f"""
    WITH {activations_sql("processed_scoring")}
    SELECT id, centroid_id, distance, activation FROM activations"""


def triangle_feature_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all customers' z-scored activations as features and return per-centroid statistics."""
    output = resolve_output_folder(spark, output)
    codebook = read_stored_codebook(spark, data_dir)
    pooled = read_pooled(spark, *input_paths(data_dir), features=codebook.dimensions)
    points = filter_valid_points(pooled, codebook)
    stats = checkpoint(
        describe_summaries(summarize(points, [codebook], zero_tolerance=ACTIVE_ABOVE))
    )
    scaler = fit_scaler(collect_profiles(stats), center=True)
    write_table(to_vectors(points, [codebook, scaler]), output, "encoded")
    return (
        stats.filter("n_values > 0")
        .withColumn("centroid_id", codebook.id_at("pos"))
        .withColumn("std", F.expr("sqrt(coalesce(variance, 0))"))
        .selectExpr(
            "centroid_id",
            "n_nonzero AS n_active",
            "mean",
            "std",
            "if(std = 0, 0, (min_value - mean) / std) AS min_z",
            "if(std = 0, 0, (max_value - mean) / std) AS max_z",
        )
    )


TRIANGLE_FEATURE_SCALING_SQL = f"""
    WITH {pooled_sql()}, {activations_sql("pooled", "is_train, id")}
    SELECT centroid_id, count(*) FILTER (activation > 1e-9) AS n_active, favg(activation) AS mean,
           coalesce(stddev_samp(activation), 0) AS std,
           if(std = 0, 0, (min(activation) - mean) / std) AS min_z,
           if(std = 0, 0, (max(activation) - mean) / std) AS max_z
    FROM activations GROUP BY centroid_id"""


def centroid_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled customers to their nearest centroid and report class balance per cluster."""
    codebook = read_stored_codebook(spark, data_dir)
    training = pack_features(
        read_table(spark, data_dir, "training_rows"), codebook.dimensions
    )
    labelled = training.filter(has_label()).drop("id")
    cluster_stats = (
        assign(filter_valid_points(labelled, codebook), codebook)
        .groupBy("centroid_id")
        .agg(
            *class_count_aggregates(),
            F.avg("target").alias("positive_share"),
            F.avg("distance").alias("mean_distance"),
        )
    )
    centroids = codebook_table(spark, codebook).select("centroid_id")
    return centroids.join(cluster_stats, "centroid_id", "left").fillna(
        0, ["n_pos", "n_neg"]
    )


CENTROID_CLASS_BALANCE_SQL = f"""
    WITH {activations_sql("(FROM training_rows WHERE target IN (0, 1))", "id, target")},
    nearest AS (
        FROM activations
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, centroid_id) = 1)
    SELECT centroid_id,
           count(*) FILTER (target = 1) AS n_pos, count(*) FILTER (target = 0) AS n_neg,
           avg(target) AS positive_share, avg(distance) AS mean_distance
    FROM centroids LEFT JOIN nearest USING (centroid_id) GROUP BY centroid_id"""
