"""Prune a random forest to a smaller depth without retraining.

MLlib trains a forest level by level and uses the depth limit only as a stopping criterion. Given
the same data and seed, a shallow forest therefore matches the top levels of a deeper one. The
exception is a level with too many nodes for one pass, where the two forests sample different but
equally random feature subsets.
"""

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from rarescore.session import scratch_folder
from rarescore.sources import files

_NO_CHILDREN = {"leftChild": -1, "rightChild": -1}


def prune_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, max_depth: int
) -> RandomForestRegressionModel:
    """Convert the nodes at ``max_depth`` into leaves that predict their positive rate."""
    # MLlib exposes a forest's nodes publicly only through the saved model.
    with scratch_folder(spark) as tmp_dir:
        forest.save(f"{tmp_dir}/deep")
        node_table = spark.read.parquet(f"{tmp_dir}/deep/data").toArrow()
        nodes_by_tree: dict[int, dict[int, dict]] = {}
        for row in node_table.to_pylist():
            nodes_by_tree.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row[
                "nodeData"
            ]
        pruned_rows = [
            {"treeID": tree_id, "nodeData": node}
            for tree_id, nodes in nodes_by_tree.items()
            for node in _prune_nodes(nodes, max_depth)
        ]
        pruned_df = spark.createDataFrame(
            pa.Table.from_pylist(pruned_rows, node_table.schema)
        )
        pruned_df.write.parquet(f"{tmp_dir}/cut/data")
        for subdir in ("metadata", "treesMetadata"):
            files.move(spark, f"{tmp_dir}/deep/{subdir}", f"{tmp_dir}/cut/{subdir}")
        pruned_forest = RandomForestRegressionModel.load(f"{tmp_dir}/cut")
    pruned_forest.set(pruned_forest.maxDepth, max_depth)
    return pruned_forest


def _prune_nodes(nodes: dict[int, dict], max_depth: int) -> list[dict]:
    """Return one tree's nodes down to ``max_depth``, renumbered in preorder."""
    pruned_nodes = []

    def copy_subtree(node: dict, depth: int) -> int:
        new_node = node | _NO_CHILDREN | {"id": len(pruned_nodes)}
        pruned_nodes.append(new_node)
        if depth < max_depth and node["leftChild"] >= 0:
            new_node.update(
                {key: copy_subtree(nodes[node[key]], depth + 1) for key in _NO_CHILDREN}
            )
        return new_node["id"]

    copy_subtree(nodes[0], 0)
    return pruned_nodes
