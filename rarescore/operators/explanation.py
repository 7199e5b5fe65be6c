"""Decompose a tree ensemble's mean score into a baseline and per-feature contributions.

A node's ``value`` is its positive rate. Each split on a row's decision path attributes the child's
value minus the parent's to the split feature, so the root value plus all contributions equals the
leaf value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.functions.expressions import constant_array
from rarescore.functions.matrices import iter_feature_blocks
from rarescore.operators.vectors import Stage, run_stages, output_feature_names

CONTRIBUTION_SCHEMA = (
    "id bigint, feature string, contribution double, baseline double, score double"
)


def read_rules(spark: SparkSession, trees_path: str, names: Sequence[str]) -> DataFrame:
    """Read the nodes of the individual trees written by ``save_trees``. Node 0 is a tree's root.

    A row goes to ``left_node`` if its preprocessed ``feature`` is at most ``threshold``, and to
    ``right_node`` otherwise. All four columns are null for leaf nodes.
    """
    round_no = F.regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]*$", 1).cast(
        "int"
    )
    split_cols = {
        "feature": F.get(constant_array(names, "string"), "split.featureIndex"),
        "threshold": F.get("split.leftCategoriesOrThreshold", 0),
        "left_node": F.col("leftChild"),
        "right_node": F.col("rightChild"),
    }
    return spark.read.parquet(f"{trees_path}/*/data").select(
        round_no.alias("round_no"),
        F.col("id").alias("node"),
        F.col("prediction").alias("value"),
        *(
            F.when(F.col("leftChild") >= 0, col).alias(name)
            for name, col in split_cols.items()
        ),
    )


def compute_contributions(
    packed: DataFrame, stages: Sequence[Stage], rules: DataFrame
) -> DataFrame:
    """Return the mean contribution across trees for each row and feature on its decision paths."""
    names = output_feature_names(packed, stages)
    nodes = rules.toPandas().sort_values(["round_no", "node"], ignore_index=True)
    tree_offsets = (nodes.index - nodes["node"]).to_numpy()
    roots, (values, thresholds) = (
        np.unique(tree_offsets),
        nodes[["value", "threshold"]].to_numpy().T,
    )
    feature_indices = np.array(
        [-1 if name is None else names.index(name) for name in nodes["feature"]]
    )
    children = tree_offsets[:, None] + nodes[["left_node", "right_node"]].fillna(
        0
    ).to_numpy(int)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, matrix in iter_feature_blocks(batches):
            matrix = run_stages(matrix, stages)
            contributions = np.zeros(matrix.shape)
            is_used = np.zeros(matrix.shape, bool)
            current_nodes = np.tile(roots, (len(matrix), 1))
            while (is_split := feature_indices[current_nodes] >= 0).any():
                row_idx = is_split.nonzero()[0]
                parent = current_nodes[is_split]
                cell = row_idx, feature_indices[parent]
                child = children[
                    parent, (matrix[cell] > thresholds[parent]).astype(int)
                ]
                np.add.at(contributions, cell, values[child] - values[parent])
                is_used[cell], current_nodes[is_split] = True, child
            row_idx, feature_idx = is_used.nonzero()
            yield pa.record_batch(
                {
                    "id": block["id"].take(row_idx),
                    "feature": pa.array(names).take(feature_idx),
                    "contribution": contributions[is_used] / len(roots),
                    "baseline": np.full(len(row_idx), values[roots].mean()),
                    "score": values[current_nodes].mean(axis=1)[row_idx],
                }
            )

    return packed.select("id", "features").mapInArrow(
        explain_partition, CONTRIBUTION_SCHEMA
    )
