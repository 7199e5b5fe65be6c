"""Check that encoding, scaling and summarising limit block copies to stay within the CPU cache."""

import tracemalloc

import numpy as np

from rarescore.operators.codebook import Codebook
from rarescore.operators.scaling import Scaler
from rarescore.operators.statistics import _RunningSummary

RNG = np.random.default_rng(3)
POINTS, CENTERS, BLOCK = (
    RNG.normal(size=shape) for shape in ((500, 2), (300, 2), (500, 300))
)
NAMES = [f"a{n}" for n in range(300)]


def run_with_peak_memory(func, matrix):
    tracemalloc.start()
    try:
        return func(matrix), tracemalloc.get_traced_memory()[1] / BLOCK.nbytes
    finally:
        tracemalloc.stop()


def test_distances_are_exact_and_allocate_one_matrix():
    codebook = Codebook(["x", "y"], np.arange(300), CENTERS)
    distances, peak_memory_ratio = run_with_peak_memory(codebook.distances, POINTS)
    assert (
        distances == np.sqrt(np.square(POINTS[:, None] - CENTERS).sum(axis=2))
    ).all()
    assert peak_memory_ratio < 1.5


def test_scaling_copies_a_block_once():
    scaler = Scaler(NAMES, np.arange(300), np.ones(300), np.arange(300.0))
    scaled, peak_memory_ratio = run_with_peak_memory(scaler, BLOCK)
    assert not scaled[:, 0].any()
    assert (scaled[:, 1:] == (BLOCK[:, 1:] - 1) / np.arange(1, 300)).all()
    assert peak_memory_ratio < 1.5


def test_summarising_copies_a_finite_block_once():
    summary = _RunningSummary(NAMES)
    _, peak_memory_ratio = run_with_peak_memory(summary.add, BLOCK)
    np.testing.assert_allclose(
        summary.squares, len(BLOCK) * BLOCK.var(axis=0), rtol=1e-12
    )
    assert peak_memory_ratio < 1.5
