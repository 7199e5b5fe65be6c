import numpy as np
import pytest

from rarescore.errors import SettingsError
from rarescore.llm.curriculum import (
    mix_documents,
    plan_curriculum,
    assign_schedules_round_robin,
)
from rarescore.llm.queries import curriculum_mix
from tests.llm.corpus import make_documents, edge_case_rows, random_text

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes, weights):
    """Allocate targets by weight, capping each at twice its size and redistributing the excess."""
    is_capped = np.zeros(len(sizes), bool)
    while True:
        scale = (1.5 * sizes.sum() - 2 * sizes[is_capped].sum()) / weights[
            ~is_capped
        ].sum()
        targets = np.where(is_capped, 2 * sizes, scale * weights)
        if (targets <= 2 * sizes).all():
            return targets
        is_capped |= targets > 2 * sizes


@pytest.mark.usefixtures("as_if_large")
def test_sources_meet_capped_targets(spark, rng, tmp_path):
    sources = rng.choices(
        ["Zed", "books", "ärger", "web", None], [1, 8, 30, 30, 3], k=900
    )
    rows = [
        (n, random_text(rng, rng.randint(1, 400)), "aa", name)
        for n, name in enumerate(sources)
    ]
    rows += edge_case_rows(rng)
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mix_pdf = curriculum_mix(spark, str(tmp_path)).toPandas()
    word_counts = [len((row[1] or "").encode().split()) for row in rows]
    assert sorted(mix_pdf["size"]) == sorted(word_counts)
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()

    source_names = ["Zed", "books", "long", "web", "ärger", None]
    sizes = np.array(
        [np.dot(word_counts, [row[3] == name for row in rows]) for name in source_names]
    )
    for size, target in zip(
        sizes, reference_targets(sizes, np.array([3, 1, 2] * 2)), strict=True
    ):
        source_pdf = mix_pdf[mix_pdf.source_size == size]
        assert source_pdf["size"].sum() == size
        assert list(source_pdf.target) == pytest.approx([target] * len(source_pdf))
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2


def test_order_follows_schedules_regardless_of_partitioning(spark, rng, plan):
    weights_by_source = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 4.0], "even": [1.0]}
    source_names = [*weights_by_source, "unscheduled"]
    docs_df = make_documents(
        spark,
        [(n, random_text(rng, 10), "aa", source_names[n % 4]) for n in range(800)],
    )
    schedules_df = spark.createDataFrame(
        list(weights_by_source.items()), SCHEDULE_SCHEMA
    )
    curriculum_pdf = plan_curriculum(docs_df, schedules_df, volume=1.0).toPandas()
    samples_pdf = (
        curriculum_pdf.explode("positions")
        .dropna()
        .sort_values(["positions", "doc_id"])
    )
    assert samples_pdf.source.value_counts().to_dict() == {
        "fading": 400,
        "late": 200,
        "even": 200,
    }
    for source, weights in weights_by_source.items():
        for progress in (0.1, 0.5, 0.8):
            grid = np.linspace(0, progress, 1001)
            area = np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(weights)), weights), grid
            )
            assert (
                abs(
                    (
                        samples_pdf.positions[samples_pdf.source == source] <= progress
                    ).sum()
                    - 200 * area
                )
                <= 0.51
            )

    mixed_df = mix_documents(docs_df.repartition(3), schedules_df, volume=1.0)
    assert mixed_df.columns == docs_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == list(samples_pdf.doc_id)
    query_plan = plan(mixed_df)
    assert "rangepartitioning(position" in query_plan
    assert not any(
        operator in query_plan
        for operator in ("EvalPython", "InArrow", "InPandas", "Cartesian")
    )


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert plan_curriculum(
        docs_df, assign_schedules_round_robin(docs_df, [[1.0]])
    ).isEmpty()


@pytest.mark.parametrize("weights", [[], [1.0, -1.0], [None], [float("nan")], None])
def test_rejects_invalid_schedule(spark, weights):
    schedules_df = spark.createDataFrame([("web", weights)], SCHEDULE_SCHEMA)
    with pytest.raises(SettingsError, match="'web' needs one schedule"):
        mix_documents(make_documents(spark, []), schedules_df)
