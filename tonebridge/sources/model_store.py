"""Loading and saving models.

Models are loaded either from a weight table, which holds all tensors as ``<model>.<tensor>`` rows, or from a
self-contained directory, which retains every saved version::

    releases/           one commit per change: the current version and the path of each version
    versions/<name>/
        manifest.json   the kind of model, its version, its tensor shapes and its settings
        tensors/        Parquet: name, row_no, weights
        embedding/      Parquet: word_id, word, vector (classifiers only)
        dictionary/     Parquet: word, freq, is_new (Chinese classifiers only)

A save writes a new version, validates it by loading it back, and only then releases it. Versions are immutable,
so a model in use is never modified, and an interrupted save leaves the current version unchanged.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.models.affine import AffineMap
from tonebridge.models.classifier import Classifier, InvalidModelError
from tonebridge.models.networks import Network, Tensors
from tonebridge.operators.encoding import MAX_ENGLISH_TOKENS
from tonebridge.operators.vocabulary import (
    CHINESE_VOCABULARY_CAP,
    top_vocabulary,
    vector_dim,
)
from tonebridge.plans.arrays import to_contiguous, from_matrix
from tonebridge.sources.commits import CommitLog
from tonebridge.sources.files import exists, read_json, write_json
from tonebridge.sources.tables import VECTOR_SCHEMA

MANIFEST_FILE = "manifest.json"
TENSOR_SCHEMA = "name string, row_no bigint, weights array<double>"
# Sequence length used to train the weight table's stacked model. The table itself does not record it.
STORED_STACKED_LENGTH = 98
TENSOR_NAME_PATTERN = (
    r"^(map\.[wb]|(bilstm|stacked)\.((fwd|bwd|top)\.[wub]|head\.[wb]))\z"
)
MAX_TENSOR_VALUES = 1 << 24


class WeightTable:
    """Loader for the three models in a ``model_weights`` table. Collects only their tensors, each with a size limit."""

    def __init__(self, model_weights: DataFrame) -> None:
        bounded = F.when(F.array_size("weights") <= MAX_TENSOR_VALUES, F.col("weights"))
        table = (
            model_weights.filter(F.col("name").rlike(TENSOR_NAME_PATTERN))
            .withColumn("weights", bounded)
            .toArrow()
        )
        if (
            oversized_names := table["name"]
            .filter(table["weights"].is_null())
            .to_pylist()
        ):
            raise InvalidModelError(
                f"tensor {oversized_names[0]} must have at most {MAX_TENSOR_VALUES} values"
            )
        self._tensors = {
            name.as_py(): _reshape(
                name.as_py(),
                weights.values.to_numpy(zero_copy_only=False),
                shape.as_py(),
            )
            for name, shape, weights in zip(
                table["name"], table["shape"], table["weights"]
            )
        }

    def map(self) -> AffineMap:
        return AffineMap(self._tensor("map.w"), self._tensor("map.b"))

    def bilstm(self, en_vectors_df: DataFrame) -> Classifier:
        network = Network(self._width("bilstm.fwd.w"), self._width("bilstm.fwd.u"))
        return _validate_classifier(
            Classifier(network, self._part("bilstm"), en_vectors_df, MAX_ENGLISH_TOKENS)
        )

    def stacked(self, zh_vectors_df: DataFrame) -> Classifier:
        network = Network(
            *(self._width(f"stacked.{name}") for name in ("fwd.w", "fwd.u", "top.u"))
        )
        vectors_df = top_vocabulary(zh_vectors_df, CHINESE_VOCABULARY_CAP)
        tensors = self._part("stacked")
        return _validate_classifier(
            Classifier(
                network,
                tensors,
                vectors_df,
                STORED_STACKED_LENGTH,
                CHINESE_VOCABULARY_CAP,
            )
        )

    def _tensor(self, name: str) -> np.ndarray:
        if name not in self._tensors:
            raise InvalidModelError(f"tensor {name} is missing")
        return self._tensors[name]

    def _width(self, name: str) -> int:
        return self._tensor(name).shape[-1]

    def _part(self, model_name: str) -> Tensors:
        prefix = f"{model_name}."
        return {
            name.removeprefix(prefix): tensor
            for name, tensor in self._tensors.items()
            if name.startswith(prefix)
        }


class ModelVersions:
    """A snapshot of the model versions at ``path``, numbered from 1. ``current`` is 0 if there are none."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._releases = CommitLog(spark, f"{path}/releases")
        self._n_releases = self._releases.count()
        # A single version directory that was copied elsewhere can be loaded as a standalone model.
        standalone = (
            ["."]
            if not self._n_releases and exists(spark, f"{path}/{MANIFEST_FILE}")
            else []
        )
        release = self._releases.read(self._n_releases - 1) if self._n_releases else {}
        self._folders = release.get("folders", standalone)
        self.current = release.get("current", len(standalone))

    def folder(self, version: int | None = None) -> str:
        """Return the directory of the given version (default: current)."""
        if not self._folders:
            raise InvalidModelError(f"there is no saved model at {self._path}")
        if version is not None and not 1 <= version <= len(self._folders):
            raise InvalidModelError(
                f"the model at {self._path} has no version {version}"
            )
        return f"{self._path}/{self._folders[(version or self.current) - 1]}"

    @contextmanager
    def adding(self) -> Iterator[tuple[str, int]]:
        """Yield the directory and number of a new version, and release it if the block exits without an error."""
        subdir = f"versions/{len(self._folders) + 1}-{uuid.uuid4().hex}"
        yield f"{self._path}/{subdir}", len(self._folders) + 1
        self._folders.append(subdir)
        self.release(len(self._folders))

    def release(self, version: int) -> None:
        """Set the current version. If two writers start from the same release, the second to commit fails."""
        self._releases.commit(
            self._n_releases, {"current": version, "folders": self._folders}
        )
        self._n_releases, self.current = self._n_releases + 1, version


def save_map(spark: SparkSession, mapping: AffineMap, path: str) -> int:
    """Save the affine map as the current model at ``path`` and return its version."""
    manifest = {
        "kind": "map",
        "input_dim": mapping.input_dim,
        "output_dim": mapping.output_dim,
    }
    with ModelVersions(spark, path).adding() as (version_dir, version):
        _save_model(
            spark,
            version_dir,
            manifest | {"version": version},
            {"w": mapping.weights, "b": mapping.bias},
        )
        load_map(spark, version_dir)
    return version


def load_map(spark: SparkSession, path: str, version: int | None = None) -> AffineMap:
    """Load the given version (default: current) of the affine map at ``path``."""
    _, tensors = _load_model(
        spark, ModelVersions(spark, path).folder(version), ("map",)
    )
    return AffineMap(tensors["w"], tensors["b"])


def save_classifier(model: Classifier, path: str) -> int:
    """Save the classifier and its word vectors as the current model at ``path`` and return its version."""
    spark = model.vectors.sparkSession
    manifest = {
        "kind": model.network.kind,
        "network": asdict(model.network),
        "length": model.length,
        "cap": model.cap,
    }
    manifest |= {
        "tokenizer": model.tokenizer,
        "has_dictionary": model.dictionary is not None,
    }
    manifest["added_tokens"] = model.added_tokens
    tables = {
        "embedding": model.vectors.select(
            "word_id",
            "word",
            _validate_vector_length("vector", model.network.input_dim),
        )
    }
    if model.dictionary is not None:
        tables["dictionary"] = model.dictionary
    with ModelVersions(spark, path).adding() as (version_dir, version):
        _save_model(
            spark, version_dir, manifest | {"version": version}, model.tensors, **tables
        )
        load_classifier(spark, version_dir)
    return version


def load_classifier(
    spark: SparkSession, path: str, kind: str | None = None, version: int | None = None
) -> Classifier:
    """Load the given version (default: current) of the classifier at ``path``. It must match ``kind``, if specified."""
    version_dir = ModelVersions(spark, path).folder(version)
    manifest, tensors = _load_model(
        spark, version_dir, (kind,) if kind else ("bilstm", "stacked")
    )
    vectors_df = spark.read.schema(VECTOR_SCHEMA).parquet(f"{version_dir}/embedding")
    dictionary_df = (
        spark.read.parquet(f"{version_dir}/dictionary")
        if manifest.get("has_dictionary")
        else None
    )
    encoding_args = (
        manifest["length"],
        manifest["cap"],
        manifest.get("tokenizer"),
        dictionary_df,
    )
    model = Classifier(
        Network(**manifest["network"]),
        tensors,
        vectors_df,
        *encoding_args,
        version=manifest.get("version", 1),
    )
    return _validate_classifier(
        replace(model, added_tokens=tuple(manifest.get("added_tokens", ())))
    )


def restore_version(spark: SparkSession, path: str, version: int) -> None:
    """Roll back the model at ``path`` to an earlier version, after verifying that it still loads."""
    versions = ModelVersions(spark, path)
    manifest = read_json(spark, f"{versions.folder(version)}/{MANIFEST_FILE}") or {}
    (load_map if manifest.get("kind") == "map" else load_classifier)(
        spark, path, version=version
    )
    versions.release(version)


def tensors_to_df(spark: SparkSession, tensors: Tensors) -> DataFrame:
    """Convert tensors to a DataFrame with one row per matrix row. A 1-D tensor is stored as row 0."""
    matrices = {
        name: np.atleast_2d(tensor).astype(np.float64)
        for name, tensor in tensors.items()
    }
    table = pa.concat_tables(
        pa.table(
            {
                "name": pa.repeat(name, len(matrix)),
                "row_no": range(len(matrix)),
                "weights": from_matrix(matrix),
            }
        )
        for name, matrix in matrices.items()
    )
    return spark.createDataFrame(table, TENSOR_SCHEMA)


def write_tensors(spark: SparkSession, tensors: Tensors, path: str) -> None:
    tensors_to_df(spark, tensors).write.parquet(path, mode="overwrite")


def read_tensors(
    spark: SparkSession, path: str, shapes: dict[str, tuple[int, ...]]
) -> Tensors:
    """Read tensors written by ``write_tensors``, validating each against its expected shape."""
    table = spark.read.schema(TENSOR_SCHEMA).parquet(path).toArrow().sort_by("row_no")
    tensors = {}
    for name, shape in shapes.items():
        rows = table.filter(pc.equal(table["name"], name))
        if not rows.num_rows:
            raise InvalidModelError(f"tensor {name} is missing from {path}")
        tensors[name] = _reshape(
            name,
            to_contiguous(rows["weights"]).flatten().to_numpy(zero_copy_only=False),
            shape,
        )
        if rows["row_no"].to_pylist() != list(range(len(np.atleast_2d(tensors[name])))):
            raise InvalidModelError(
                f"the rows of tensor {name} do not match its shape {tuple(shape)}"
            )
    return tensors


def _save_model(
    spark: SparkSession,
    path: str,
    manifest: dict,
    tensors: Tensors,
    **tables: DataFrame,
) -> None:
    write_tensors(spark, tensors, f"{path}/tensors")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    shapes = {name: tensor.shape for name, tensor in tensors.items()}
    write_json(spark, f"{path}/{MANIFEST_FILE}", manifest | {"shapes": shapes})


def _load_model(
    spark: SparkSession, path: str, allowed_kinds: tuple[str, ...]
) -> tuple[dict, Tensors]:
    manifest = read_json(spark, f"{path}/{MANIFEST_FILE}")
    if manifest is None:
        raise InvalidModelError(f"there is no saved model at {path}")
    if manifest["kind"] not in allowed_kinds:
        raise InvalidModelError(
            f"the model at {path} is {manifest['kind']}, expected {' or '.join(allowed_kinds)}"
        )
    return manifest, read_tensors(spark, f"{path}/tensors", manifest["shapes"])


def _validate_vector_length(col_name: str, length: int) -> Column:
    message = F.format_string(
        f"the network reads vectors of length {length}, but that of %s has another",
        "word",
    )
    return (
        F.when(F.array_size(col_name) == length, F.col(col_name))
        .otherwise(F.raise_error(message))
        .alias(col_name)
    )


def _reshape(name: str, values: np.ndarray, shape: list[int]) -> np.ndarray:
    if values.size != math.prod(shape):
        raise InvalidModelError(
            f"tensor {name} has {values.size} values, but its shape is {tuple(shape)}"
        )
    return values.astype(np.float64).reshape(shape)


def _validate_classifier(model: Classifier) -> Classifier:
    expected = model.network.input_dim
    if (actual := vector_dim(model.vectors, default=expected)) != expected:
        raise InvalidModelError(
            f"the network reads vectors of length {expected}, but the word vectors have {actual}"
        )
    return model
