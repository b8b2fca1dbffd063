"""A sentiment classifier that bundles and validates the components needed to score text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonebridge.models.networks import Network, Tensors


class InvalidModelError(ValueError):
    """Raised when a model has missing or incompatible components."""


def check_shapes(tensors: Tensors, expected_shapes: dict[str, tuple[int, ...]]) -> None:
    """Raise ``InvalidModelError`` if an expected tensor is missing or has the wrong shape."""
    for name, shape in expected_shapes.items():
        if name not in tensors:
            raise InvalidModelError(f"tensor {name} is missing")
        if tensors[name].shape != tuple(shape):
            raise InvalidModelError(
                f"tensor {name} has shape {tensors[name].shape}, expected {tuple(shape)}"
            )


@dataclass(frozen=True, eq=False)
class Classifier:
    """A sentiment model. The small network ``tensors`` are held locally; the word ``vectors`` stay distributed.

    ``length`` is the maximum number of leading tokens a BiLSTM reads, or the fixed length that a stacked network's
    input is padded or truncated to. Pretrained words with an id of ``cap`` or higher are out of vocabulary.
    ``tokenizer`` is the tokenizer name, if set, and a Chinese model may include a segmentation ``dictionary``
    (word, freq, is_new). ``added_tokens`` are special tokens that have a vector but are not in the pretrained
    vocabulary. ``version`` is set when the model is loaded.
    """

    network: Network
    tensors: Tensors
    vectors: DataFrame
    length: int
    cap: int | None = None
    tokenizer: str | None = None
    dictionary: DataFrame | None = None
    added_tokens: tuple[str, ...] = ()
    version: int | None = None

    def __post_init__(self) -> None:
        check_shapes(self.tensors, self.network.shapes())
