"""Check the tables that queries write to their output directories."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from rarescore.queries import deliveries, duplicates, inputs
from tests.invented_tables import FEATURES
from tests.support import load


def sort_by_id(pdf):
    return pdf.sort_values("id", ignore_index=True)


def test_invalid_rows_are_quarantined_with_all_columns(spark, invented_dir, output):
    violations_pdf = (
        inputs.validate_inputs(spark, invented_dir, output).where("is_train").toPandas()
    )
    training_pdf = load(invented_dir, "training_rows")
    quarantined_pdf = load(output, "quarantine").query("is_train")[training_pdf.columns]
    expected_pdf = training_pdf[training_pdf.id.isin(violations_pdf.id)]
    pd.testing.assert_frame_equal(
        sort_by_id(quarantined_pdf), sort_by_id(expected_pdf), check_dtype=False
    )


def test_cleaning_preserves_passthrough_features(spark, invented_dir, output):
    inputs.clean_pooled_rows(spark, invented_dir, output)
    pooled_pdf = load(output, "pooled")
    passthrough_cols = [name for name in FEATURES if name not in ("var3", "var38")]
    assert list(pooled_pdf.columns[3:]) == [
        *passthrough_cols,
        "log_var38",
        "var3_repaired",
        "zero_count",
    ]
    output_pdf = sort_by_id(pooled_pdf[~pooled_pdf.is_train])
    input_pdf = sort_by_id(load(invented_dir, "scoring_rows"))
    pd.testing.assert_frame_equal(
        output_pdf[passthrough_cols], input_pdf[passthrough_cols], check_exact=True
    )


def test_attach_outcome_labels_splits_scoring_rows_by_label_status(
    spark, invented_dir, output
):
    status_pdf = inputs.attach_outcome_labels(spark, invented_dir, output).toPandas()
    training_pdf = load(output, "training")
    scoring_pdf = load(output, "scoring")
    assert list(training_pdf.columns) == ["id", *FEATURES, "target"]
    assert list(scoring_pdf.columns) == ["id", *FEATURES]
    assert sorted(training_pdf.id) == sorted(
        status_pdf.id[status_pdf.status == "labelled"]
    )
    assert sorted(scoring_pdf.id) == sorted(
        status_pdf.id[status_pdf.status != "labelled"]
    )


def test_dedup_label_vote_is_idempotent(spark, invented_dir, tmp_path):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    duplicates.dedup_label_vote(spark, invented_dir, first_dir)
    assert (
        duplicates.dedup_label_vote(spark, first_dir, second_dir)
        .where("n_rows > 1")
        .isEmpty()
    )
    first_pdf, second_pdf = (
        sort_by_id(load(path, "training_rows")) for path in (first_dir, second_dir)
    )
    assert list(first_pdf.columns) == ["id", *FEATURES, "target"]
    pd.testing.assert_frame_equal(first_pdf, second_pdf, check_exact=True)


def test_csv_ingest_writes_each_data_line_to_exactly_one_table(
    spark, invented_dir, output
):
    deliveries.csv_ingest_quarantine(spark, invented_dir, output)
    tables = [load(output, name) for name in ("training", "scoring", "quarantine")]
    ingested_pdf = pd.concat(
        table.rename(columns=lambda name: name.lstrip("_")) for table in tables
    )
    key_cols = ["file_name", "line_no"]
    lines_pdf = load(invented_dir, "export_lines").query("line_no > 1")
    assert sorted(ingested_pdf[key_cols].to_numpy().tolist()) == sorted(
        lines_pdf[key_cols].to_numpy().tolist()
    )
    assert len(tables[2].merge(lines_pdf, on=[*key_cols, "line"])) == len(tables[2])
    assert list(tables[0].columns[:242]) == ["id", *FEATURES, "target"]
    assert "target" not in tables[1]


def test_queries_reject_existing_output_directory(spark, invented_dir, output):
    Path(output).mkdir()
    with pytest.raises(FileExistsError):
        duplicates.dedup_label_vote(spark, invented_dir, output)
