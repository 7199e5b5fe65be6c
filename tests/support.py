"""Test helpers for checking results against DuckDB and in-memory pandas/NumPy references."""

import time
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from rarescore.packing import pack_features

RAW_TABLES = ("training_rows", "scoring_rows")
PROCESSED_TABLES = ("processed_training", "processed_scoring")


def packed(spark, rows, schema):
    return pack_features(spark.createDataFrame(rows, schema))


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame, or the given columns, as sorted tuples with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the schema, null counts and values match a DuckDB query on the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if field.type != "double"
    ]
    pdfs = (table.sort_by(sort_keys).to_pandas() for table in (actual, expected))
    pd.testing.assert_frame_equal(*pdfs, rtol=1e-9, atol=1e-9)
    assert actual.sort_by(sort_keys).select(
        [name for name, _ in sort_keys]
    ).to_pydict() == (
        expected.sort_by(sort_keys).select([name for name, _ in sort_keys]).to_pydict()
    )


def load(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def select_feature_columns(pdf):
    return pdf.filter(regex=r"^var\d+$")


def load_usable(data_dir, name):
    pdf = load(data_dir, name)
    is_valid = np.isfinite(select_feature_columns(pdf)).all(axis=1) & (pdf.var38 > 0)
    return pdf[is_valid & pdf.target.isin([0, 1]) if "target" in pdf else is_valid]


def deduplicate_by_vote(training):
    """Deduplicate on features, keeping the minimum ID and the majority label (positive on ties)."""
    keys = select_feature_columns(training).astype(object).apply(tuple, axis=1)
    groups = training.groupby(keys).agg(id=("id", "min"), share=("target", "mean"))
    deduplicated = training.merge(groups, on="id")
    return deduplicated.assign(target=(deduplicated.pop("share") >= 0.5).astype(int))


def pooled_z_scores(data_dir):
    """Clean, select and standardise the features of valid raw rows, indexed by (is_train, id)."""
    pdfs = [load_usable(data_dir, name).set_index("id") for name in RAW_TABLES]
    raw = select_feature_columns(
        pd.concat(pdfs, keys=[True, False], names=["is_train"])
    ).astype(float)
    cleaned_columns = {
        "log_var38": np.log(raw.var38),
        "var3_repaired": raw.var3.replace(-999999, 2),
    }
    features = raw.drop(columns=["var38", "var3"]).assign(**cleaned_columns)
    features["zero_count"] = (features == 0).sum(axis=1)
    features = features.loc[:, features.nunique() > 1]
    variances = features.to_numpy(np.longdouble).var(axis=0)
    is_first_occurrence = [
        not np.isclose(variances[:n], v, 1e-12, 0).any()
        for n, v in enumerate(variances)
    ]
    features = features.loc[:, is_first_occurrence]
    return (features - features.mean()) / features.std()


def load_known_outcomes(data_dir):
    outcomes = load(data_dir, "outcomes").drop_duplicates("id")
    return outcomes[outcomes.target.isin([0, 1])]


def pairwise_auc(pdf):
    """Compute AUC by comparing the scores of every positive-negative pair."""
    positives, negatives = (
        pdf.score[pdf.target == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def read_score_files(folder):
    """Read a folder's score CSVs in filename order, as a downstream consumer would."""
    files = sorted(Path(folder).glob("*.csv"))
    lines = [
        line.split(",") for path in files for line in path.read_text().splitlines()
    ]
    return pd.DataFrame(
        [(int(row_id), float(score)) for row_id, score in lines],
        columns=["id", "score"],
    )


def snapshot_folder(folder):
    """Return the mtime and size of every file under a folder, for detecting changes."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.stat().st_size) for path in files}


class ConcurrencyTracker:
    """Stub that simulates a slow action and records the number of concurrent calls."""

    def __init__(self):
        self.running, self.counts = [], []

    def __call__(self, *args):
        self.running.append(args)
        self.counts.append(len(self.running))
        time.sleep(0.5)
        self.running.pop()
