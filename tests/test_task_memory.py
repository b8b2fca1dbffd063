"""Tests that peak task memory stays small relative to input size. No Spark session is required."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.support import plain
from tests.support.awkward_tables import random_tensors
from tonebridge.models import affine
from tonebridge.models.networks import Network
from tonebridge.operators import neighbours, scoring
from tonebridge.plans.arrays import from_matrix, to_matrix


def measure_peak_memory(func):
    """Return the result of ``func()`` and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_query_block_is_mapped_without_extra_copies():
    ids = np.arange(20_000)[::-1]
    vectors = np.random.default_rng(1).standard_normal((20_000, 100), np.float32)
    vectors[::10] = 0
    words = pa.table({"word_id": ids, "vector": from_matrix(vectors)})
    block, peak_bytes = measure_peak_memory(
        lambda: neighbours._VectorBlock(words, affine.AffineMap.identity(100))
    )
    nonzero_vectors = vectors[vectors.any(axis=1)][::-1]
    assert block.words["word_id"].to_pylist() == sorted(ids[vectors.any(axis=1)])
    assert np.allclose(
        block.units,
        nonzero_vectors / np.linalg.norm(nonzero_vectors, axis=1, keepdims=True),
    )
    assert peak_bytes < 3.5 * vectors.nbytes


def test_scoring_projects_words_in_bounded_chunks():
    rng = np.random.default_rng(2)
    tensors = random_tensors(Network(4, 32), rng)
    vectors = rng.normal(size=(50_001, 4))
    sequences = np.arange(50_000).reshape(-1, 10)
    embeddings = (pa.array(np.arange(50_000)), vectors)
    scores, peak_bytes = measure_peak_memory(
        lambda: next(scoring._score_batch(from_matrix(sequences), embeddings, tensors))
    )
    expected = [
        plain.logit(tensors, list(vectors[sequence])) for sequence in sequences[::100]
    ]
    assert (
        scores.field("logit").to_pylist()[::100] == pytest.approx(expected, abs=1e-9)
        and peak_bytes < 25e6
    )


def test_affine_map_fit_does_not_copy_entire_batch():
    src_vectors = np.random.default_rng(3).standard_normal((40_000, 20), np.float32)
    batch = pa.record_batch(
        {
            "src_vector": from_matrix(src_vectors),
            "tgt_vector": from_matrix(2 * src_vectors),
        }
    )
    factor, peak_bytes = measure_peak_memory(
        lambda: to_matrix(next(affine._factor_pairs([batch], 20, 20))["equation"])
    )
    assert (
        np.allclose(np.linalg.solve(factor[:, :21], factor[:, 21:]), 2 * np.eye(21, 20))
        and peak_bytes < batch.nbytes
    )
