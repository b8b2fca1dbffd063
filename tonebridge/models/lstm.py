"""A single LSTM layer over a batch of variable-length sequences.

A layer has input weights ``w`` [4H, D], recurrent weights ``u`` [4H, H] and a bias ``b`` [4H]. The
four quarters of ``w.x + u.h + b`` are the input, forget, candidate and output gates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np

from tonebridge.plans.arrays import run_starts, sum_by_key

# For weight matrices with at least this many elements, BLAS is faster with the weights as the left operand.
WIDE_LAYER_THRESHOLD = 100_000


class PackedLayout:
    """A time-major layout for a batch of packed sequences, with no padding.

    Sequences must be sorted by descending length, so those active at any time step form a prefix of the batch.
    ``forward`` and ``backward`` map each packed slot to its token index in the concatenated sequences.
    """

    def __init__(self, lengths: np.ndarray):
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        offsets = np.concatenate([[0], np.cumsum(batch_sizes)])
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        row = np.arange(len(step)) - offsets[step]
        first_token = (np.cumsum(lengths) - lengths)[row]
        steps_left = lengths[row] - 1 - step

        self.rows = len(lengths)
        self.steps = [
            slice(start, stop)
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        self.forward = first_token + step
        self.backward = first_token + steps_left
        self.mirror = offsets[steps_left] + row
        self.last = offsets[lengths[lengths > 0] - 1] + np.flatnonzero(lengths)
        self._running = batch_sizes
        self._row = row
        self._firsts = offsets[:-1]

    def distinct_steps(self, slots: np.ndarray) -> list[slice]:
        """Return the slice to compute at each time step, excluding trailing duplicate rows.

        Excluded rows have had the same ``slots`` (such as padding) so far as the slice's last row, and share its
        state. Ordering the most heavily padded sequences last therefore saves computation.
        """
        last_distinct_row = np.maximum.reduceat(
            self._row * run_starts(slots), self._firsts
        )
        widths = np.minimum(np.maximum.accumulate(last_distinct_row) + 1, self._running)
        return [
            slice(step.start, step.start + width)
            for step, width in zip(self.steps, widths.tolist())
        ]


def _make_matmul(weights: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes ``rows @ weights``, optimized for being called at every time step."""
    if weights.size >= WIDE_LAYER_THRESHOLD:
        left = np.ascontiguousarray(weights.T)
        return lambda rows: np.ascontiguousarray((left @ rows.T).T)
    right = np.ascontiguousarray(weights)
    return lambda rows: rows @ right


def _run_lstm_steps(
    u: np.ndarray, inputs: Iterable[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (c, tanh c, h) per step, overwriting each input ``w.x + b`` [rows, 4H] with the gates [4, rows, H]."""
    units = u.shape[1]
    recurrent_matmul = _make_matmul(u.T)
    # sigmoid(x) = (tanh(x / 2) + 1) / 2, so a single tanh call covers all four gates.
    scales = np.array([0.5, 0.5, 1, 0.5], u.dtype)[:, None, None]
    c = h = np.zeros((1, units), u.dtype)
    for step_input in inputs:
        num_rows = len(step_input)
        preactivations = recurrent_matmul(_pad_rows(h, num_rows))
        preactivations += step_input
        gates = step_input.reshape(4, num_rows, units)
        gates[:] = preactivations.reshape(num_rows, 4, units).swapaxes(0, 1)
        gates *= scales
        i, f, g, o = np.tanh(gates, out=gates)
        for sigmoid_gates in (gates[:2], o):
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
        c = f * _pad_rows(c, num_rows)
        c += i * g
        tanh_c = np.tanh(c)
        h = tanh_c * o
        yield c, tanh_c, h


def _pad_rows(values: np.ndarray, num_rows: int) -> np.ndarray:
    """Truncate or pad ``values`` to ``num_rows`` rows, repeating the last row as padding."""
    return (
        values[:num_rows]
        if num_rows <= len(values)
        else values.take(np.arange(num_rows), axis=0, mode="clip")
    )


def _accumulate_padded_gradient(total: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Backpropagate ``gradient`` through ``_pad_rows`` and add the result to ``total`` in place."""
    total[: len(gradient)] += gradient[: len(total)]
    if len(gradient) > len(total):
        total[-1] += gradient[len(total) :].sum(axis=0)
    return total


def _read(
    u: np.ndarray, projected: np.ndarray, slots: np.ndarray, packing: PackedLayout
) -> Iterator[np.ndarray]:
    """Yield the hidden states at each time step."""
    inputs = (projected[slots[step]] for step in packing.distinct_steps(slots))
    return (
        _pad_rows(h, step.stop - step.start)
        for step, (*_, h) in zip(packing.steps, _run_lstm_steps(u, inputs))
    )


def final_states(
    u: np.ndarray, projected: np.ndarray, slots: np.ndarray, packing: PackedLayout
) -> np.ndarray:
    """Return each sequence's final hidden state (zeros if empty). Slot ``n`` has the input ``projected[slots[n]]``."""
    states = np.zeros((packing.rows, u.shape[1]), u.dtype)
    for step, h in zip(packing.steps, _read(u, projected, slots, packing)):
        states[: step.stop - step.start] = h
    return states


def all_states(
    u: np.ndarray, projected: np.ndarray, slots: np.ndarray, packing: PackedLayout
) -> np.ndarray:
    """Return the hidden state at every packed slot."""
    states = np.empty((len(slots), u.shape[1]), u.dtype)
    for step, h in zip(packing.steps, _read(u, projected, slots, packing)):
        states[step] = h
    return states


def unroll(
    u: np.ndarray, projected: np.ndarray, slots: np.ndarray, packing: PackedLayout
) -> tuple[np.ndarray, Callable]:
    """Run the forward pass and return the hidden state at every slot, along with a backpropagation function.

    That function takes the hidden state gradients and returns those of the used rows of ``projected`` and of ``u``.
    """
    units = u.shape[1]
    steps = packing.distinct_steps(slots)
    input_ids = np.concatenate([slots[:0], *(slots[step] for step in steps)])
    gate_slices = [
        slice(*bounds)
        for bounds in pairwise(
            accumulate((step.stop - step.start for step in steps), initial=0)
        )
    ]
    gates = projected.take(input_ids, axis=0)
    states = np.empty((len(slots), units), u.dtype)
    h_prev, c_prev, cell_cache = (
        np.zeros((len(input_ids), units), u.dtype),
        np.zeros((1, units), u.dtype),
        [],
    )
    outputs = _run_lstm_steps(u, (gates[gate_slice] for gate_slice in gate_slices))
    for step, next_slice, (c, tanh_c, h) in zip(
        packing.steps, [*gate_slices[1:], slice(0, 0)], outputs
    ):
        cell_cache.append((c_prev, tanh_c))
        c_prev = c
        states[step], h_prev[next_slice] = _pad_rows(
            h, step.stop - step.start
        ), _pad_rows(h, next_slice.stop - next_slice.start)

    def backpropagate(d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        recurrent_matmul = _make_matmul(u)
        d_h_next = d_c_next = np.zeros((0, units), u.dtype)
        for step, gate_slice, (c_prev, tanh_c) in reversed(
            list(zip(packing.steps, gate_slices, cell_cache))
        ):
            num_rows = len(tanh_c)
            i, f, g, o = gates[gate_slice].reshape(4, num_rows, units)
            d_i, d_f, d_g, d_o = d_gates = 1 - gates[gate_slice].reshape(
                4, num_rows, units
            )
            d_c = _accumulate_padded_gradient(
                _accumulate_padded_gradient(np.zeros_like(tanh_c), d_states[step]),
                d_h_next,
            )
            d_c *= o
            scratch = d_c * tanh_c
            d_o *= scratch
            scratch *= tanh_c
            d_c -= scratch
            _accumulate_padded_gradient(d_c, d_c_next)
            d_c_next = d_c * f
            d_f *= d_c_next
            d_f *= _pad_rows(c_prev, num_rows)
            d_c *= i
            d_i *= np.multiply(d_c, g, out=scratch)
            scratch *= g
            np.subtract(d_c, scratch, out=d_g)
            gates[gate_slice].reshape(num_rows, 4, units)[:] = d_gates.swapaxes(0, 1)
            d_h_next = recurrent_matmul(gates[gate_slice])
        # An upper layer in a stack reads each input row once and in order, so its gradients need no aggregation.
        d_projected = (
            gates
            if (input_ids[1:] > input_ids[:-1]).all()
            else sum_by_key(input_ids, gates)[1]
        )
        return d_projected, gates.T @ h_prev

    return states, backpropagate
