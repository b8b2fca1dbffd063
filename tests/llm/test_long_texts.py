"""Tests for counting terms and n-grams in texts of any length with bounded memory. All texts are synthetic."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import extract_terms
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words
from tonebridge.llm import lexical_search, words
from tonebridge.llm.resampling import FeatureSettings

TEXTS = [
    *(text and text[:600] for text in EDGE_CASE_TEXTS),
    "far" + " ." * 400 + "apart",
    " ".join(random_words(200, 0)),
    None,
]


@pytest.fixture(params=[1, 7, 64, 1_000])
def short_stretches(request, monkeypatch):
    monkeypatch.setattr(words, "STRETCH_BYTES", request.param)


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_ngrams_are_counted_once_across_chunk_boundaries(short_stretches, max_words):
    actual = Counter()
    for length, buckets, counts in FeatureSettings(max_words, 1_009).of(
        pa.array(TEXTS)
    ):
        actual.update(
            (index, length, bucket)
            for index, bucket in zip(np.repeat(range(len(TEXTS)), counts), buckets)
        )
    assert actual == Counter(
        (
            index,
            length,
            zlib.crc32(" ".join(terms[start : start + length]).encode()) % 1_009,
        )
        for index, terms in enumerate(map(extract_terms, TEXTS))
        for length in range(1, max_words + 1)
        for start in range(len(terms) - length + 1)
    )


def test_term_counts_accumulate_across_chunks(short_stretches):
    vocabulary = lexical_search._build_vocabulary(pa.array(TEXTS))
    decoded_terms = [term.decode() for term in vocabulary.to_pylist()]
    for text, row in zip(
        TEXTS,
        lexical_search._count_terms(pa.array(TEXTS), vocabulary).to_pylist(),
        strict=True,
    ):
        assert row["length"] == len(extract_terms(text))
        assert dict(
            zip((decoded_terms[term_id] for term_id in row["terms"]), row["counts"])
        ) == Counter(extract_terms(text))


@pytest.mark.parametrize(
    "count_words",
    [
        lambda texts: sum(
            counts[0]
            for length, _, counts in FeatureSettings().of(texts)
            if length == 1
        ),
        lambda texts: lexical_search._count_terms(
            texts, pa.array([b"a"], pa.large_binary())
        )[0]["length"].as_py(),
    ],
)
def test_peak_memory_stays_below_half_of_input_size(monkeypatch, count_words):
    monkeypatch.setattr(words, "STRETCH_BYTES", 1 << 16)
    texts = pa.array(["a longer text " * 1_000_000])
    tracemalloc.start()
    try:
        assert (
            count_words(texts) == 3_000_000
            and tracemalloc.get_traced_memory()[1] < texts.nbytes / 2
        )
    finally:
        tracemalloc.stop()
