"""Tests for file formats: round trips, record order, rejection and quarantine. The corrupt inputs are synthetic."""

from __future__ import annotations

import bz2
import gzip
import struct
from itertools import product

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.sources import reviews, vector_files
from tonebridge.sources.landing import write_files


def test_line_that_is_not_a_single_json_object_is_malformed(spark, tmp_path):
    review = '{"overall":4,"reviewText":"t"}'
    bad_lines = [
        review + ",{}] junk",
        f"{review},{review}]",
        review + "]",
        review + review,
        f"[{review}]",
    ]
    (tmp_path / "dump.json").write_text("\n".join([*bad_lines, review]))
    parsed_df = reviews.read_review_dumps(spark, str(tmp_path)).rows.select(
        "review_text", "bad_line"
    )
    assert_same_rows(parsed_df, [*((None, line) for line in bad_lines), ("t", None)])


@pytest.mark.parametrize("name", ["big.vec", "big.vec.bz2"])
def test_vector_order_is_preserved_across_input_splits(spark, setting, tmp_path, name):
    setting("spark.sql.files.maxPartitionBytes", "40000")
    rng = np.random.default_rng(0)
    lines = [
        f"w{rng.integers(3_000)} " + " ".join(f"{x:.6f}" for x in rng.normal(size=12))
        for _ in range(4_000)
    ]
    content = "\n".join(["3990 12", *lines]).encode()
    (tmp_path / name).write_bytes(
        bz2.compress(content, 1) if name.endswith("bz2") else content
    )
    expected = [
        (name, n, *entry)
        for n, entry in enumerate(plain.parse_text_vectors(content).items())
    ]
    assert_same_rows(
        vector_files.read_text_vectors(spark, str(tmp_path)).vectors,
        expected,
        tolerance=0,
    )


def test_drops_only_invalid_utf8_bytes_from_words(spark, tmp_path):
    parts = [
        b"a",
        b"\xe4\xb8",
        b"\xad",
        b"\xff",
        b"\xef\xbf\xbd",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
        b"\xc0",
        b"\r",
        b"\t",
    ]
    words = [
        b"%d:" % n + b"".join(word) for n, word in enumerate(product(parts, repeat=3))
    ]
    (tmp_path / "a.vec").write_bytes(
        b"%d 1\n" % len(words) + b"".join(word + b" 1\n" for word in words)
    )
    vectors_df = vector_files.read_text_vectors(spark, str(tmp_path)).vectors
    assert_same_rows(
        vectors_df.select("word_id", "word"),
        [(n, w.decode(errors="ignore")) for n, w in enumerate(words)],
    )


def test_rejected_vector_files_are_reported_with_reason(spark, awkward):
    landing_dir = awkward.landed("vectors_text")
    write_files(
        dataframe_from_rows(
            spark, [("empty.vec", b"")], "file_name string, content binary"
        ),
        landing_dir,
    )
    assert dict(
        collect_rows(vector_files.read_text_vectors(spark, landing_dir).rejected)
    ) == {
        "few.vec": vector_files.REASON_TOO_FEW_ENTRIES,
        "short.vec": vector_files.REASON_DIMENSION_MISMATCH,
        "words.vec": vector_files.REASON_DIMENSION_MISMATCH,
        "headless.vec": vector_files.REASON_INVALID_HEADER,
        "empty.vec": vector_files.REASON_INVALID_HEADER,
    }
    assert dict(
        collect_rows(
            vector_files.read_binary_vectors(
                spark, awkward.landed("vectors_binary")
            ).rejected
        )
    ) == {
        "cut.bin.gz": vector_files.REASON_TOO_FEW_ENTRIES,
        "headless.bin.gz": vector_files.REASON_INVALID_HEADER,
    }


def test_truncated_binary_file_loads_if_complete_up_to_limit(spark, tmp_path):
    entries = b"".join(b"w%d " % n + struct.pack("<f", n) for n in range(6_000))
    (tmp_path / "a b.bin").write_bytes(b"9000 1\n" + entries)
    loaded = vector_files.read_binary_vectors(spark, str(tmp_path), limit=5_000)
    assert_same_rows(
        loaded.vectors, [("a b.bin", n, f"w{n}", [float(n)]) for n in range(5_000)]
    )
    assert vector_files.read_binary_vectors(spark, str(tmp_path)).vectors.isEmpty()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = dataframe_from_rows(
        spark, [("../outside", b"x")], "file_name string, content binary"
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside").exists()
