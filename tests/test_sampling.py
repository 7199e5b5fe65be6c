from itertools import combinations
from math import exp, factorial, sqrt

import pytest

from rarescore.errors import InputError, SettingsError
from rarescore.operators.sampling import (
    bootstrap,
    coverage_by_round,
    rebalance,
    rebalance_rounds,
)
from rarescore.queries import sampling
from rarescore.sources.tables import read_table
from tests.support import deduplicate_by_vote, load, load_usable, collect_sorted_tuples


def approx_count(expected):
    """Return a matcher for a Poisson count with a tolerance of about five standard deviations."""
    return pytest.approx(expected, abs=5 * sqrt(expected) + 3)


def assert_sample_matches(draw_counts, output, data_dir):
    sample = load(output, "sample")
    assert list(sample.columns) == list(load(data_dir, "training_rows").columns)
    assert sorted(sample.id) == sorted(draw_counts.id.repeat(draw_counts.draws))


@pytest.mark.parametrize("fraction", [0, 0.17, 1, 4.5])
def test_draws_follow_the_poisson_distribution(spark, fraction):
    counts = dict(
        bootstrap(spark.range(100_000), fraction).groupBy("draws").count().collect()
    )
    for k in range(12):
        assert counts.get(k, 0) == approx_count(
            100_000 * exp(-fraction) * fraction**k / factorial(k)
        )


def test_bootstrap_is_numerically_stable_for_large_fraction(spark):
    draws = bootstrap(spark.range(2000), 5000).toPandas().draws
    assert draws.sum() == approx_count(2000 * 5000)
    assert draws.var() == pytest.approx(5000, rel=0.2)


def test_draws_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    assert collect_sorted_tuples(bootstrap(df, seed=1)) == collect_sorted_tuples(
        bootstrap(df.repartition(7), seed=1)
    )
    assert collect_sorted_tuples(bootstrap(df, seed=1)) != collect_sorted_tuples(
        bootstrap(df, seed=-1)
    )


def test_bootstrap_rejects_negative_fraction(spark):
    with pytest.raises(SettingsError):
        bootstrap(spark.range(1), -0.1)


@pytest.mark.parametrize("target", [0, 1])
def test_rebalance_requires_both_classes(spark, target):
    with pytest.raises(InputError, match="a class is missing"):
        rebalance(spark.range(5).selectExpr("id", f"{target} AS target"))


def test_written_bootstrap_sample_matches_draw_counts(spark, invented_dir, output):
    draw_counts = sampling.sample_with_replacement(
        spark, invented_dir, output
    ).toPandas()
    assert sorted(draw_counts.id) == sorted(load(invented_dir, "training_rows").id)
    assert draw_counts.draws.sum() == approx_count(len(draw_counts))
    assert_sample_matches(draw_counts, output, invented_dir)


@pytest.mark.parametrize("multiplier", [5, 30])
def test_written_rebalanced_sample_matches_draw_counts(
    spark, invented_dir, output, multiplier
):
    draw_counts = sampling.undersample(
        spark, invented_dir, output, multiplier
    ).toPandas()
    positives, negatives = (
        draw_counts.draws[draw_counts.target == target] for target in (1, 0)
    )
    assert (
        len(draw_counts)
        == load(invented_dir, "training_rows").target.isin([0, 1]).sum()
    )
    assert (positives == 1).all()
    assert negatives.sum() == approx_count(multiplier * len(positives))
    assert_sample_matches(draw_counts, output, invented_dir)


def test_rounds_sample_independently_from_deduplicated_rows(spark, invented_dir):
    draw_counts = sampling.undersample_rounds(spark, invented_dir).toPandas()
    draws_by_round = draw_counts.pivot(
        index=["target", "id"], columns="round_no", values="draws"
    )
    deduplicated = deduplicate_by_vote(load_usable(invented_dir, "training_rows"))
    assert sorted(draws_by_round.index) == sorted(
        zip(deduplicated.target, deduplicated.id, strict=True)
    )
    positives = draws_by_round.loc[1]
    negatives = draws_by_round.loc[0]
    assert (positives == 1).all(axis=None)
    assert list(negatives.sum()) == [approx_count(6 * len(positives))] * 20
    inclusion_prob = 1 - exp(-6 * len(positives) / len(negatives))
    for round_pair in combinations(range(20), 2):
        assert (negatives[list(round_pair)] > 0).all(axis=1).sum() == approx_count(
            len(negatives) * inclusion_prob**2
        )


def test_coverage_matches_actual_draws(spark, invented_dir):
    df = read_table(spark, invented_dir, "training_rows").select("id", "target")
    draw_counts = rebalance_rounds(df).where("target = 0").toPandas()
    draws_by_round = draw_counts.pivot(index="id", columns="round_no", values="draws")
    cumulative_coverage = (draws_by_round.cumsum(axis=1) > 0).sum()
    expected = [
        (n, len(draws_by_round), draws_by_round[n].sum(), cumulative_coverage[n])
        for n in range(20)
    ]
    assert (
        collect_sorted_tuples(sampling.undersample_coverage(spark, invented_dir))
        == expected
    )


@pytest.mark.parametrize(("target", "expected"), [(0, [(0, 5, 0, 0)]), (1, [])])
def test_coverage_with_a_single_class(spark, target, expected):
    df = spark.range(5).selectExpr("id", f"{target} AS target")
    assert collect_sorted_tuples(coverage_by_round(df, rounds=1)) == expected
