from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries
from tonebridge.llm.bpe import BytePairTokenizer, unpack_ids
from tonebridge.plans.literals import dataframe_from_rows

# Synthetic fragments covering edge cases in text splitting, normalisation and pre-tokenization.
FRAGMENTS = [
    *"  \n\n\t\r\v\f\x00\x1f\x7f\x85\xa0\u1680\u180e\u2003\u200b\u2028\u205f\u3000",
    *"''.,=<|@[`{07²½aeEstZÀÉßÿ×÷ªµİıΣςя中あ한😀\u0301\u0338\u1100\u1161\ua7c0\U00016e40\U0001e4d0",
    *[
        "the",
        "The",
        "'s",
        "'ll",
        "'RE",
        "<|endoftext|>",
        "<|startoftext|>",
        "aaaa",
        "====",
        "ab" * 70,
    ],
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(spark, request):
    return BytePairTokenizer(spark, tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def assert_matches_library(docs, tokenizer, reference):
    encoded = docs.withColumn("ids", F.lit("unrelated")).select(
        "text", tokenizer.encode("text").alias("ids")
    )
    rows = collect_rows(
        encoded.select("text", unpack_ids("ids"), tokenizer.decode("ids"))
    )
    assert len(rows) == docs.count()
    for text, ids, decoded in rows:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids, repr(
            text
        )[:200]
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_edge_case_texts_match_reference(spark, both):
    assert_matches_library(make_edge_case_documents(spark), *both)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, " ")]])
def test_batches_without_words_match_reference(spark, both, rows):
    assert_matches_library(documents(spark, rows), *both)


def test_random_fragment_combinations_match_reference(spark, both):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert_matches_library(documents(spark, enumerate(texts)), *both)


def test_decoding_arbitrary_ids_matches_reference(spark, both):
    tokenizer, reference = both
    id_lists = [
        np.random.default_rng(n).integers(0, [300, 52_000][n % 2], 20).tolist()
        for n in range(300)
    ]
    packed = dataframe_from_rows(
        spark,
        [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)],
        "ids binary",
    )
    expected = [
        (reference.decode(ids, skip_special_tokens=False),) for ids in [*id_lists, []]
    ]
    assert collect_rows(packed.select(tokenizer.decode("ids"))) == expected


def test_byte_level_encoding_round_trips(spark):
    tokenizer = BytePairTokenizer(spark, tokenizer_path("byte_bpe_50k.json"))
    for text, decoded in collect_rows(
        make_edge_case_documents(spark).select(
            "text", tokenizer.decode(tokenizer.encode("text"))
        )
    ):
        assert decoded == (text or "")


def test_rejects_unsupported_normalizer(spark, tmp_path):
    spec = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="text preparation"):
        BytePairTokenizer(spark, str(tmp_path / "other.json"))


def test_corpus_digests_match_reference(spark, corpus_dir, sql):
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in sql("SELECT doc_id, text FROM documents"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)
