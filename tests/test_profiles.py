"""Tests that approximate profiling reports stay within their error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from rarescore.operators.profiling import approximate_bin_edges
from rarescore.packing import pack_features
from rarescore.queries.profiles import approx_distinct_counts, approx_feature_quantiles
from tests.invented_tables import FEATURES
from tests.support import RAW_TABLES, select_feature_columns, load


def assert_cuts_within_tolerance(bin_edges, values):
    values = np.sort(values[np.isfinite(values)])
    bin_edges = bin_edges.sort_values("cut_no")
    rank = len(values) * bin_edges.cut_no / 32
    tolerance = 0.001 * len(values) + 1
    assert list(bin_edges.cut_no) == list(range(1, 32))
    assert (bin_edges.n_values == len(values)).all()
    assert bin_edges.cut_value.is_monotonic_increasing
    assert bin_edges.cut_value.isin(values + 0.0).all()
    assert (
        np.searchsorted(values, bin_edges.cut_value, "left") <= rank + tolerance
    ).all()
    assert (
        np.searchsorted(values, bin_edges.cut_value, "right") >= rank - tolerance
    ).all()


@pytest.mark.parametrize("tables", ["invented_dir", "supplied_dir"])
def test_pooled_feature_quantiles_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bin_edges = approx_feature_quantiles(spark, data_dir).toPandas()
    pooled = np.vstack(
        [select_feature_columns(load(data_dir, name)) for name in RAW_TABLES]
    )
    for name, values in zip(FEATURES, pooled.T, strict=True):
        assert_cuts_within_tolerance(bin_edges[bin_edges.feature == name], values)


def test_bin_edges_are_within_tolerance_when_input_exceeds_sketch_size(spark):
    df = spark.range(200_000, numPartitions=9).selectExpr(
        "id",
        "if(id % 3 = 0, 0, tan(id)) AS mixed",
        "id + 1D AS rising",
        "double('nan') AS broken",
    )
    bin_edges = approximate_bin_edges(pack_features(df)).toPandas()
    values = df.toPandas()
    assert set(bin_edges.feature) == {"mixed", "rising"}
    for name, feature_edges in bin_edges.groupby("feature"):
        assert_cuts_within_tolerance(feature_edges, values[name].to_numpy())


@pytest.mark.parametrize("tables", ["invented_dir", "supplied_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = pq.read_table(
        f"{data_dir}/training_rows.parquet", columns=FEATURES
    ).to_pydict()
    columns = {
        name: [x if x == x else "NaN" for x in column] for name, column in table.items()
    }
    columns["all_features"] = list(zip(*columns.values(), strict=True))
    report = approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.feature for row in report) == sorted(columns)
    for feature, n_values, n_distinct in report:
        non_null_values = [value for value in columns[feature] if value is not None]
        assert n_distinct <= n_values == len(non_null_values)
        assert n_distinct == pytest.approx(len(set(non_null_values)), rel=0.05, abs=2)
