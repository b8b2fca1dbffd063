"""Forward and backward passes of the two sentiment networks over a batch of token sequences.

``bilstm``   processes the word vectors in both directions and concatenates the two final hidden states.
``stacked``  feeds both directions' hidden states at every position into a third LSTM, ``top``.

Both end in a linear ``head`` that outputs the logit of positive sentiment. A batch consists of ``tokens``, the
concatenated sequences as row indices into ``vectors``, and their ``lengths``, sorted in descending order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tonebridge.models.lstm import PackedLayout, all_states, final_states, unroll

Tensors = dict[str, np.ndarray]
DIRECTIONS = ("fwd", "bwd")


@dataclass(frozen=True)
class Network:
    """Layer sizes. A network with ``top_units`` is stacked; one without is a plain BiLSTM."""

    input_dim: int
    units: int
    top_units: int = 0

    @property
    def kind(self) -> str:
        return "stacked" if self.top_units else "bilstm"

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the expected shape of each tensor."""
        layers = {direction: (self.input_dim, self.units) for direction in DIRECTIONS}
        if self.top_units:
            layers["top"] = (2 * self.units, self.top_units)
        shapes = {}
        for layer, (input_dim, units) in layers.items():
            shapes |= {
                f"{layer}.w": (4 * units, input_dim),
                f"{layer}.u": (4 * units, units),
                f"{layer}.b": (4 * units,),
            }
        return shapes | {
            "head.w": (1, self.top_units or 2 * self.units),
            "head.b": (1,),
        }


def project_words(tensors: Tensors, vectors: np.ndarray) -> Tensors:
    """Precompute each word's input projection ``w.x + b`` in both directions, to reuse across its occurrences."""
    return {
        layer: vectors @ tensors[f"{layer}.w"].T + tensors[f"{layer}.b"]
        for layer in DIRECTIONS
    }


def predict(
    tensors: Tensors, projected: Tensors, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the logit for each sequence."""
    packing = PackedLayout(lengths)
    compute_states = all_states if "top.w" in tensors else final_states
    forward = compute_states(
        tensors["fwd.u"], projected["fwd"], tokens[packing.forward], packing
    )
    backward = compute_states(
        tensors["bwd.u"], projected["bwd"], tokens[packing.backward], packing
    )
    if "top.w" in tensors:
        top_inputs = (
            np.hstack([forward, backward[packing.mirror]]) @ tensors["top.w"].T
            + tensors["top.b"]
        )
        features = final_states(
            tensors["top.u"], top_inputs, np.arange(len(tokens)), packing
        )
    else:
        features = np.hstack([forward, backward])
    return features @ tensors["head.w"][0] + tensors["head.b"]


def loss_and_gradients(
    tensors: Tensors,
    vectors: np.ndarray,
    tokens: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    tune_vectors: bool = True,
) -> tuple[float, Tensors, np.ndarray]:
    """Return the batch's mean cross-entropy loss and its gradients with respect to ``tensors`` and ``vectors``.

    The ``vectors`` gradient is zero unless ``tune_vectors`` is set. Every row of ``vectors`` must be referenced by
    at least one token.
    """
    packing = PackedLayout(lengths)
    slots = {"fwd": tokens[packing.forward], "bwd": tokens[packing.backward]}
    projected = project_words(tensors, vectors)
    states, backprop_fns = {}, {}
    for layer in DIRECTIONS:
        states[layer], backprop_fns[layer] = unroll(
            tensors[f"{layer}.u"], projected.pop(layer), slots[layer], packing
        )
    if "top.w" in tensors:
        concat_states = np.hstack([states["fwd"], states["bwd"][packing.mirror]])
        top_inputs = concat_states @ tensors["top.w"].T
        top_inputs += tensors["top.b"]
        states["top"], backprop_fns["top"] = unroll(
            tensors["top.u"], top_inputs, np.arange(len(tokens)), packing
        )

    outputs = (
        [states["top"]]
        if "top.w" in tensors
        else [states[layer] for layer in DIRECTIONS]
    )
    features = np.zeros((packing.rows, tensors["head.w"].shape[1]), outputs[0].dtype)
    features[: len(packing.last)] = np.hstack(
        [output[packing.last] for output in outputs]
    )
    logits = features @ tensors["head.w"][0] + tensors["head.b"]
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))

    d_logits = ((0.5 * np.tanh(0.5 * logits) + 0.5 - labels) / packing.rows).astype(
        features.dtype
    )
    gradients = {
        "head.w": d_logits[None] @ features,
        "head.b": d_logits.sum(keepdims=True),
    }
    # The outputs are no longer needed, so reuse their buffers for their gradients.
    d_outputs = outputs
    d_features = d_logits[: len(packing.last), None] * tensors["head.w"]
    for d_output, d_last in zip(d_outputs, np.hsplit(d_features, len(outputs))):
        d_output.fill(0)
        d_output[packing.last] = d_last
    if "top.w" in tensors:
        d_gates, gradients["top.u"] = backprop_fns["top"](*d_outputs)
        gradients |= {"top.w": d_gates.T @ concat_states, "top.b": d_gates.sum(axis=0)}
        d_forward, d_backward = np.hsplit(
            np.matmul(d_gates, tensors["top.w"], out=concat_states), 2
        )
        d_backward = d_backward[packing.mirror]
    else:
        d_forward, d_backward = d_outputs

    d_vectors = np.zeros_like(vectors)
    for layer, d_states in zip(DIRECTIONS, (d_forward, d_backward)):
        d_projected, gradients[f"{layer}.u"] = backprop_fns.pop(layer)(d_states)
        gradients |= {
            f"{layer}.w": d_projected.T @ vectors,
            f"{layer}.b": d_projected.sum(axis=0),
        }
        if tune_vectors:
            d_vectors += d_projected @ tensors[f"{layer}.w"]
    return loss, gradients, d_vectors
