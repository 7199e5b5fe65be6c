"""Tests for CSV extracts, delivered files and score files."""

import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rarescore.errors import InputError
from rarescore.layout import MALFORMED_LINE, Layout
from rarescore.operators.validation import filter_rejected_rows, filter_valid_rows
from rarescore.packing import feature_types, unpack_features
from rarescore.sources.extracts import read_csv, read_extract
from rarescore.sources.lines import with_line_numbers, with_split_metadata
from rarescore.sources.score_files import (
    read_scores,
    range_partition_scores,
    write_scores,
)
from tests.support import read_score_files, collect_sorted_tuples


def unpack_without_malformed_column(packed_df):
    assert packed_df.filter(F.col(MALFORMED_LINE).isNotNull()).collect() == []
    return unpack_features(packed_df.drop(MALFORMED_LINE))


@pytest.fixture
def scores(spark):
    return spark.range(600).selectExpr(
        "int(id % 2) AS round_no", "xxhash64(id) AS id", "1 / (id + 3) AS score"
    )


def test_read_extract_applies_layout(spark, tmp_path):
    (tmp_path / "in.csv").write_text("KEY,a,b,Unhappy\n1,5,0.5,1\n2,6,1e3,-1\n3,7,,0\n")
    layout = Layout(id_column="key", target_column="unhappy", negative_label=-1)
    df = unpack_without_malformed_column(
        read_extract(spark, str(tmp_path / "in.csv"), layout)
    )
    assert df.dtypes == [
        ("id", "bigint"),
        ("a", "int"),
        ("b", "double"),
        ("target", "int"),
    ]
    assert collect_sorted_tuples(df) == [
        (1, 5, 0.5, 1),
        (2, 6, 1000.0, 0),
        (3, 7, None, None),
    ]


def test_non_numeric_values_become_null_and_columns_stay_numeric(spark, tmp_path):
    # The corrupted fields are synthetic test data.
    (tmp_path / "in.csv").write_text("id,a,b,empty\n1,n/a,0.5,\nx,6,?,\n")
    df = read_extract(spark, str(tmp_path / "in.csv"))
    assert feature_types(df) == {"a": "bigint", "b": "double", "empty": "bigint"}
    assert collect_sorted_tuples(unpack_without_malformed_column(df)) == [
        (1, None, 0.5, None),
        (None, 6, None, None),
    ]


def test_fractional_ids_become_null_and_large_ids_keep_precision(spark, tmp_path):
    (tmp_path / "in.csv").write_text(f"id,a\n1,5\n1.5,6\n{2**53},7\n{2**53 + 1},8\n")
    df = unpack_without_malformed_column(read_extract(spark, str(tmp_path / "in.csv")))
    assert collect_sorted_tuples(df) == [(1, 5), (2**53, 7), (2**53 + 1, 8), (None, 6)]


def test_rejects_concatenated_and_truncated_lines(spark, tmp_path):
    # The corrupted lines are synthetic test data.
    path = tmp_path / "in.csv"
    path.write_text("id,a,var38\n1,1,4\n2,1,53,1,7\n4,1\n")
    df = read_extract(spark, str(path))
    assert collect_sorted_tuples(filter_valid_rows(df), "id") == [(1,)]
    assert collect_sorted_tuples(
        filter_rejected_rows(df), "reason", MALFORMED_LINE
    ) == [
        ("field_count", "2,1,53,1,7"),
        ("field_count", "4,1"),
    ]
    assert (
        filter_valid_rows(
            read_extract(spark, str(path), features=["a"]), amount=None
        ).count()
        == 1
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv(spark, str(path)).collect()


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("id,desk\n1,north\n", "not: desk"),
        ("key,a\n1,2\n", "no id column"),
        ("id,a\nfirst,2\n", "whole numbers"),
    ],
)
def test_invalid_extracts_raise_descriptive_errors(spark, tmp_path, text, message):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(InputError, match=message):
        read_extract(spark, str(tmp_path / "in.csv"))


def test_read_csv_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,a,b\n1,2,3\n")
    (tmp_path / "two.csv").write_text("id,b,a\n4,5,6\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), "id int, a int, b int").collect()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, n_lines in (("large.csv", 5000), ("small.csv", 3)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, n_lines + 1)))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = with_line_numbers(
        with_split_metadata(small_split_session.read.text(str(tmp_path)))
    )
    assert lines.rdd.getNumPartitions() > 10
    assert lines.filter("value = string(line_no)").count() == lines.count() == 5003


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("single_file", [False, True])
def test_score_partitions_are_sorted_by_id_and_keep_full_precision(
    spark, scores, output, single_file
):
    write_scores(scores, output, ["round_no"], single_file=single_file)
    for round_no in (0, 1):
        folder = Path(output, f"round_no={round_no}")
        lines = list(read_score_files(folder).itertuples(index=False, name=None))
        assert lines == collect_sorted_tuples(
            scores.filter(F.col("round_no") == round_no), "id", "score"
        )
        assert (len(list(folder.glob("*.csv"))) == 1) == single_file
    assert collect_sorted_tuples(
        read_scores(spark, output, "round_no int"), *scores.columns
    ) == collect_sorted_tuples(scores)


@pytest.mark.parametrize("by", [[], ["round_no"]])
def test_single_score_set_is_sorted_by_id(scores, output, by):
    write_scores(scores.withColumn("round_no", F.lit(7)), output, by, single_file=True)
    lines = read_score_files(f"{output}/round_no=7" if by else output)
    assert [(key,) for key in lines.id] == collect_sorted_tuples(scores, "id")


@pytest.mark.usefixtures("as_if_large")
def test_single_file_output_uses_distributed_sort(spark, scores, output, plan):
    model_scores = scores.selectExpr(
        "if(round_no = 0, 'a b/ü%', 'c') AS model", "id", "score"
    )
    plan_text = plan(range_partition_scores(model_scores, ["model"]))
    assert re.search(r"rangepartitioning\(model#\d+ ASC[^,]*, id#", plan_text)
    write_scores(model_scores, output, ["model"], single_file=True)
    assert len(list(Path(output).rglob("*.csv"))) == 2
    assert collect_sorted_tuples(
        read_scores(spark, output, "model string"), *model_scores.columns
    ) == collect_sorted_tuples(model_scores)


def test_write_scores_rejects_existing_folder_even_if_empty(scores, tmp_path):
    with pytest.raises(FileExistsError):
        write_scores(scores, str(tmp_path))
