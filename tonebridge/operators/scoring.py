"""Classifier inference on DataFrames of text.

A scorer builds its lookup tables once and can then score any number of DataFrames or micro-batches. As long as
the vectors in use fit in a broadcast, the text is not shuffled. Vector sequences are never materialised as
columns: tasks receive tokens and look up the vectors locally, which keeps rows hundreds of times smaller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tonebridge.functions.linguistic import ENGLISH_TOKENIZERS
from tonebridge.functions.sequences import (
    add_boundary_markers,
    pad_fixed,
    truncate_head,
)
from tonebridge.functions.text import tokenize_chars
from tonebridge.models.affine import AffineMap
from tonebridge.models.classifier import Classifier, InvalidModelError
from tonebridge.models.networks import Tensors, predict, project_words
from tonebridge.operators.metrics import with_decisions
from tonebridge.operators.segmentation import Segmenter
from tonebridge.operators.translation import (
    join_translation_vectors,
    check_dimensions,
    translate_words,
    fill_missing_vectors,
)
from tonebridge.operators.vocabulary import END, START, UNKNOWN, top_vocabulary
from tonebridge.plans.arrays import (
    to_contiguous,
    first_occurrence_indices,
    list_lengths,
    pieces,
    lookup_indices,
    sorted_distinct,
    concat_ranges,
    to_matrix,
)
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.plans.lookup import TaskLookup
from tonebridge.plans.workspace import materialize

# "single" roughly doubles scoring speed, but the last few digits of a probability then depend on batching.
PRECISION_SETTING = "spark.tonebridge.scoringPrecision"

# Tokenizer name for a BiLSTM whose vocabulary is Chinese characters, each mapped to the vector of its translation.
TRANSLATED_CHARACTERS = "translated-characters"

# Together these bound a task's working memory, regardless of vocabulary size.
TOKENS_PER_PROJECTION = 200_000
WORDS_PER_PROJECTION = 4_096
SEQUENCES_PER_BATCH = 96

_SCORE_FIELD = StructField(
    "_score", StructType().add("logit", DoubleType()).add("n_unknown", IntegerType())
)


def build_vector_lookup(
    vectors: DataFrame, dim: int, fallback: list[float] | None = None
) -> TaskLookup:
    """Build a lookup from the first column (a word or id) to ``vector``. Missing keys map to ``fallback`` or zeros."""
    key = vectors.columns[0]
    fallback_row = np.array([fallback or [0.0] * dim], np.float32)

    def prepare(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
        return to_contiguous(table[key]), np.vstack(
            [to_matrix(table["vector"], dim), fallback_row]
        )

    return TaskLookup(vectors, key, prepare)


class SequenceScorer:
    """Runs a network over arrays of keys from ``build_vector_lookup``, at the precision of its tensors."""

    def __init__(
        self, spark: SparkSession, tensors: Tensors, vectors: TaskLookup
    ) -> None:
        self._tensors = spark.sparkContext.broadcast(tensors)
        self._vectors = vectors

    def score(
        self, df: DataFrame, sequence: Column, drop: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``logit`` and ``n_unknown``, the number of keys without a vector. Both are null for a null array."""
        tensors = self._tensors

        def kernel(
            sequences: pa.Array, lookup: tuple[pa.Array, np.ndarray]
        ) -> Iterator[pa.Array]:
            return _score_batch(sequences, lookup, tensors.value)

        return (
            self._vectors.apply(df, sequence, kernel, _SCORE_FIELD, drop=drop)
            .select("*", "_score.*")
            .drop("_score")
        )


def _build_word_scorer(
    model: Classifier, vectors: DataFrame, fallback: list[float] | None = None
) -> SequenceScorer:
    lookup = build_vector_lookup(
        vectors.select("word", "vector"), model.network.input_dim, fallback
    )
    spark = vectors.sparkSession
    dtype = {"double": np.float64, "single": np.float32}[
        spark.conf.get(PRECISION_SETTING, "double")
    ]
    return SequenceScorer(
        spark,
        {name: tensor.astype(dtype) for name, tensor in model.tensors.items()},
        lookup,
    )


def _score_batch(
    sequences: pa.Array, lookup: tuple[pa.Array, np.ndarray], tensors: Tensors
) -> Iterator[pa.Array]:
    keys, vectors = lookup
    lengths = list_lengths(sequences)
    starts = np.cumsum(lengths) - lengths
    token_ids = lookup_indices(sequences.flatten(), keys)
    known_cumsum = np.concatenate([[0], np.cumsum(token_ids < len(keys))])
    padding = np.searchsorted(known_cumsum, known_cumsum[starts], side="right") - starts
    # Deduplicate so repeated texts are scored once per batch. Sequences with similar padding share the padding timesteps.
    first_indices = first_occurrence_indices(token_ids, lengths)
    distinct = np.unique(first_indices)
    longest_first = distinct[np.lexsort((padding[distinct], -lengths[distinct]))]
    logits = np.empty(len(sequences))

    def score_group(group: np.ndarray, vocab_ids: np.ndarray) -> None:
        projected = project_words(
            tensors, vectors[vocab_ids].astype(tensors["fwd.w"].dtype)
        )
        for rows in np.array_split(group, len(group) // SEQUENCES_PER_BATCH + 1):
            local_ids = np.searchsorted(
                vocab_ids, token_ids[concat_ranges(starts[rows], lengths[rows])]
            )
            logits[rows] = predict(tensors, projected, local_ids, lengths[rows])

    groups = [
        longest_first[chunk]
        for chunk in pieces(lengths[longest_first], TOKENS_PER_PROJECTION)
    ]
    while groups:
        group = groups.pop()
        vocab_ids = sorted_distinct(
            token_ids[concat_ranges(starts[group], lengths[group])]
        )
        if len(vocab_ids) > WORDS_PER_PROJECTION and len(group) > 1:
            groups += np.array_split(group, 2)
        else:
            score_group(group, vocab_ids)
    n_unknown = (
        lengths - known_cumsum[starts + lengths] + known_cumsum[starts]
    ).astype(np.int32)
    yield pa.StructArray.from_arrays(
        [logits[first_indices], n_unknown],
        _SCORE_FIELD.dataType.names,
        mask=sequences.is_null(),
    )


class EnglishScorer:
    """Scores English text with a BiLSTM after truncating, adding boundary markers and mapping unknowns to ``<unk>``."""

    def __init__(self, model: Classifier) -> None:
        if model.tokenizer == TRANSLATED_CHARACTERS:
            raise InvalidModelError(
                "this model has been translated, and reads only Chinese"
            )
        vectors = model.vectors.select("word", "vector")
        zeros = [0.0] * model.network.input_dim
        special_vectors = dict(
            vectors.filter(F.col("word").isin(START, END, UNKNOWN)).collect()
        )
        missing_markers = [
            (marker, zeros) for marker in (START, END) if marker not in special_vectors
        ]
        markers = dataframe_from_rows(
            vectors.sparkSession, missing_markers, "word string, vector array<float>"
        )
        self._model = model
        self._not_words = [*model.added_tokens, *dict(missing_markers)]
        self._scorer = _build_word_scorer(
            model, vectors.unionByName(markers), special_vectors.get(UNKNOWN)
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with logit, probability and prediction (1 if probability > 0.5).

        ``n_unknown`` counts the scored tokens outside the pretrained vocabulary. The model specifies the tokenizer.
        """
        tokens = truncate_head(
            ENGLISH_TOKENIZERS[self._model.tokenizer or "words"](text_col),
            self._model.length,
        )
        n_special = F.array_size(
            F.filter("_tokens", lambda token: token.isin(self._not_words))
        )
        tokenized = df.withColumn("_tokens", tokens).withColumn("_n_special", n_special)
        scored = self._scorer.score(
            tokenized,
            add_boundary_markers("_tokens", START, END),
            drop=[text_col, "_tokens"],
        )
        with_counts = scored.withColumn(
            "n_unknown", F.col("n_unknown") + F.col("_n_special")
        ).drop("_n_special")
        return with_decisions(with_counts)


class ChineseScorer:
    """Scores Chinese text with a stacked network. Padding and unknown words both use the vector of word id 0.

    ``cap`` may lower the model's vocabulary cap.
    """

    def __init__(
        self, model: Classifier, segmenter: Segmenter, cap: int | None = None
    ) -> None:
        vectors = top_vocabulary(
            model.vectors, model.cap if cap is None else min(cap, model.cap)
        )
        fallback_row = model.vectors.filter(F.col("word_id") == 0).first()
        fallback = None if fallback_row is None else fallback_row.vector
        self._model, self._segmenter = model, segmenter
        self._scorer = _build_word_scorer(model, vectors, fallback)

    @classmethod
    def with_dictionary(
        cls, model: Classifier, dictionary: DataFrame | None, cap: int | None = None
    ) -> ChineseScorer:
        """Create a scorer that segments with ``dictionary``, defaulting to the one saved with the model."""
        dictionary = model.dictionary if dictionary is None else dictionary
        if dictionary is None:
            raise InvalidModelError(
                "the model was saved without a dictionary, so one has to be given"
            )
        return cls(model, Segmenter(dictionary), cap)

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add tokens, logit, probability and prediction (1 if probability >= 0.5)."""
        return self._score_tokens(self._segmenter.segment(df, text_col))

    def score_in_turn(self, df: DataFrame, text_col: str) -> DataFrame:
        """Like ``score``, but materialise the tokens first so that a task needs one Python worker instead of two.

        This suits streaming, where workers stay alive between micro-batches and retain their allocated memory.
        """
        return self._score_tokens(materialize(self._segmenter.segment(df, text_col)))

    def _score_tokens(self, docs: DataFrame) -> DataFrame:
        scored = self._scorer.score(
            docs, pad_fixed("tokens", self._model.length, padding=None)
        )
        return with_decisions(scored.drop("n_unknown"), inclusive=True)


class TransferScorer:
    """Scores Chinese tokens with an English BiLSTM, embedding each token with the vector of its translation.

    ``vectors`` maps each Chinese ``word`` to that ``vector``. Unknown tokens stay in the sequence as zero vectors.
    Texts are scored in full without markers, unless ``as_trained`` enables the English truncation and boundary markers.
    """

    def __init__(
        self, model: Classifier, vectors: DataFrame, as_trained: bool = False
    ) -> None:
        vectors = vectors.select("word", "vector")
        if as_trained:
            is_marker = F.col("word").isin(START, END)
            vectors = vectors.filter(~is_marker).unionByName(
                model.vectors.filter(is_marker).select("word", "vector")
            )
        self._model, self._as_trained = model, as_trained
        self._scorer = _build_word_scorer(model, vectors)

    @classmethod
    def through_map(
        cls,
        model: Classifier,
        mapping: AffineMap,
        source: DataFrame,
        target: DataFrame,
        as_trained: bool = False,
    ) -> TransferScorer:
        """Create a scorer that translates each ``source`` word to the ``target`` word nearest to its mapped vector."""
        return cls(
            model, translated_vectors(model, mapping, source, target), as_trained
        )

    def score(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add n_tokens, n_embedded, logit, probability and prediction (1 if probability > 0.5)."""
        with_counts = df.withColumn("_tokens", tokens).withColumn(
            "n_tokens", F.array_size("_tokens")
        )
        sequence = (
            _truncate_and_add_markers(F.col("_tokens"), self._model)
            if self._as_trained
            else F.col("_tokens")
        )
        scored = self._scorer.score(
            with_counts.withColumn("n_embedded", F.array_size(sequence)),
            sequence,
            ["_tokens"],
        )
        scored = scored.withColumn(
            "n_embedded", F.col("n_embedded") - F.col("n_unknown")
        ).drop("n_unknown")
        return with_decisions(scored)


def translated_vectors(
    model: Classifier, mapping: AffineMap, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Return each ``word`` in ``source`` with the ``vector`` of its nearest ``target`` word, as input for ``model``."""
    check_dimensions(source, target, mapping)
    if mapping.output_dim != model.network.input_dim:
        raise InvalidModelError(
            f"the map gives vectors of length {mapping.output_dim}, but the network reads {model.network.input_dim}"
        )
    return fill_missing_vectors(
        join_translation_vectors(translate_words(source, target, mapping), target),
        mapping.output_dim,
    )


def build_standalone_scorer(model: Classifier) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that scores a Chinese text column using only the given stacked or translated model."""
    if model.network.kind == "stacked":
        return ChineseScorer.with_dictionary(model, None).score_in_turn
    if model.tokenizer != TRANSLATED_CHARACTERS:
        raise InvalidModelError(
            "this model reads English, and has to be translated before it can score Chinese"
        )
    scorer = TransferScorer(model, model.vectors)
    return lambda df, text_col: scorer.score(df, tokenize_chars(text_col))


def _truncate_and_add_markers(tokens: Column, model: Classifier) -> Column:
    return add_boundary_markers(truncate_head(tokens, model.length), START, END)
