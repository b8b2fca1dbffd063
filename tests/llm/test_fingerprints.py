from __future__ import annotations

import hashlib
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import collect_rows
from tonebridge.llm import fingerprints
from tonebridge.llm.fingerprints import fingerprint, estimate_jaccard


def reference_fingerprint(text):
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in re.findall("[^\r\n]+", text or "")
    ]
    hex_digits = ""
    for lane in range(fingerprints.LANES):
        seed = xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        total = sum(
            int.from_bytes(xxhash.xxh64_digest(digest, seed)[:2], signed=True) | 1
            for digest in digests
        )
        hex_digits += f"{total % 2**32:08x}"
    return hex_digits


def make_lines_literal(*ranges):
    return F.lit("\n".join(f"line {n}" for numbers in ranges for n in numbers))


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def test_edge_case_fingerprints_match_reference_and_round_trip_through_hex(spark):
    fingerprinted = make_edge_case_documents(spark).select(
        "text", fingerprint("text").alias("lanes")
    )
    encoded = fingerprinted.withColumn("digits", fingerprints.to_hex("lanes"))
    for text, lanes, hex_digits, decoded in collect_rows(
        encoded.withColumn("back", fingerprints.from_hex("digits"))
    ):
        assert hex_digits == reference_fingerprint(text) and decoded == lanes


def test_lanes_wrap_instead_of_overflowing(spark):
    text = "same\n" * 140_000
    assert value(spark, fingerprints.to_hex(fingerprint(F.lit(text)))) == value(
        spark,
        fingerprints.to_hex(
            fingerprints.combine_fingerprints(
                fingerprint(F.lit("")), fingerprint(F.lit("same")), 140_000
            )
        ),
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\r\n\r\nb\na\n", "a\nb\nc\nc", "a\nb c"]
    original, reordered, repeated, joined = value(
        spark, F.array(*(fingerprint(F.lit(text)) for text in texts))
    )
    assert original == reordered and original != repeated and original != joined


def test_incremental_updates_match_full_recompute(spark):
    extended = fingerprints.add_paragraphs(
        fingerprint(make_lines_literal(range(10))), make_lines_literal(range(20, 25))
    )
    updated = fingerprints.remove_paragraphs(extended, make_lines_literal(range(3)))
    assert value(
        spark, updated == fingerprint(make_lines_literal(range(20, 25), range(3, 10)))
    )


def test_aggregate_matches_fingerprint_of_concatenated_texts(spark):
    docs = documents(spark, enumerate(["a\nb", None, "c", "a"])).withColumn(
        "lanes", fingerprint("text")
    )
    aggregate_hex = fingerprints.to_hex(fingerprints.aggregate_fingerprints("lanes"))
    assert docs.agg(aggregate_hex).first()[0] == reference_fingerprint("a\na\nb\nc")
    assert docs.limit(0).agg(aggregate_hex).first()[0] == reference_fingerprint("")


@pytest.mark.parametrize(
    "shift, jaccard", [(0, 1), (10, 90 / 110), (50, 50 / 150), (100, 0)]
)
def test_jaccard_estimate_tracks_paragraph_overlap(spark, shift, jaccard):
    estimate = value(
        spark,
        estimate_jaccard(
            fingerprint(make_lines_literal(range(100))),
            fingerprint(make_lines_literal(range(shift, 100 + shift))),
        ),
    )
    assert (
        0 <= estimate <= 1
        and estimate == pytest.approx(jaccard, abs=0.15)
        and (estimate == 1) == (shift == 0)
    )


def test_jaccard_estimate_handles_empty_and_null_inputs(spark):
    empty = fingerprint(F.lit(None).cast("string"))
    non_empty = fingerprint(F.lit("a"))
    pairs = [
        (empty, fingerprint(F.lit(""))),
        (empty, non_empty),
        (F.lit(None).cast("array<int>"), non_empty),
    ]
    assert value(spark, F.array(*(estimate_jaccard(*pair) for pair in pairs))) == [
        1,
        0,
        None,
    ]
