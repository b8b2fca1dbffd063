"""Tests that a training step avoids unnecessary copies of large arrays. These tests do not require Spark."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tests.support.awkward_tables import random_tensors
from tonebridge.models import lstm
from tonebridge.models.networks import Network, loss_and_gradients
from tonebridge.plans.arrays import sum_by_key


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sum_by_key_sums_skewed_key_in_order_without_full_copy():
    rng = np.random.default_rng(0)
    keys = rng.integers(-200, 50, 20_000).clip(0)
    rows = rng.standard_normal((20_000, 64), np.float32)
    expected = [sum(rows[keys == key]) for key in np.unique(keys)]
    (_, sums), peak = measure_peak_memory(sum_by_key, keys, rows)
    assert np.array_equal(sums, expected) and peak < rows.nbytes / 4


def test_lstm_does_not_copy_gradient_when_inputs_are_unique():
    rng = np.random.default_rng(1)
    layout = lstm.PackedLayout(np.full(100, 50))
    projected = rng.normal(size=(5_000, 64))
    states, backpropagate = lstm.unroll(
        rng.normal(size=(64, 16)), projected, np.arange(5_000), layout
    )
    (gradient, _), peak = measure_peak_memory(backpropagate, np.ones_like(states))
    assert gradient.shape == projected.shape and peak < projected.nbytes / 4


def bilstm_values_per_token_and_unit(n_words):
    rng = np.random.default_rng(3)
    tokens = np.arange(10_000) % n_words
    tensors = random_tensors(Network(3, 32), rng)
    vectors = rng.normal(size=(n_words, 3))
    _, peak = measure_peak_memory(
        loss_and_gradients,
        tensors,
        vectors,
        tokens,
        np.full(100, 100),
        np.arange(100) % 2,
    )
    return peak / (8 * 10_000 * 32)


def test_bilstm_concatenates_only_final_states():
    # Each direction stores four gates, two cell values and two states.
    assert bilstm_values_per_token_and_unit(101) < 2 * 8 + 2


def test_bilstm_frees_activations_after_backpropagating_each_direction():
    # When all words are distinct, the input gradient of one direction needs four more values.
    assert bilstm_values_per_token_and_unit(10_000) < 2 * 8 + 4 + 2
