from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries
from tonebridge.llm.packing import (
    OpenBins,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tonebridge.plans.literals import dataframe_from_rows


def assert_valid_plan(df):
    """Validate each piece against the reference tokenizer and return the length of each sequence."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in collect_rows(df.select("doc_id", "text")):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    plan = collect_rows(queries.packing_plan(df))
    sequence_lengths = defaultdict(int)
    assert_same_rows([row[:5] for row in plan], expected)
    for _, _, _, length, _, sequence, offset in sorted(plan, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert all(length <= 1024 for length in sequence_lengths.values())
    return list(sequence_lengths.values())


def test_corpus_packs_within_one_percent_of_lower_bound(spark, corpus_dir):
    lengths = assert_valid_plan(queries.table(spark, corpus_dir, "documents"))
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 1024)


def test_handles_edge_cases_and_empty_input(spark):
    assert_valid_plan(
        make_edge_case_documents(spark).withColumns(
            {"ids": F.lit(1), "offset": F.lit(2), "length": F.lit(3)}
        )
    )
    assert assert_valid_plan(documents(spark, [])) == []


@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins, free_spaces = OpenBins(12, max_open_bins), []
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=12)
        if space < 12:
            free_spaces.remove(space)
        free_spaces = sorted(filter(None, [*free_spaces, space - length]))[
            -max_open_bins:
        ]
        assert bins.place(length)[1] == 12 - space
        assert bins.open == len(free_spaces)


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError):
        OpenBins(12, 3).place(length)


def test_sequences_contain_every_piece_and_are_independent_of_partitioning(spark):
    rows = [
        (n, np.arange(100 * n, 100 * n + n % 20, dtype="<u4").tobytes())
        for n in range(200)
    ] + [(200, None)]
    pieces_df = split_into_pieces(
        dataframe_from_rows(spark, rows, "doc_id long, ids binary"), 8, end_id=2
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", F.lit("unrelated")),
        8,
        documents=100_000,
        open_bins=3,
    )
    assert sorted(collect_rows(packed_df)) == sorted(
        collect_rows(pack_pieces(pieces_df.repartition(7), 8, 100_000, open_bins=3))
    )
    sequences = {row[0]: row[1:] for row in collect_rows(assemble_sequences(packed_df))}
    for doc_id, _, _, length, ids, sequence, offset in collect_rows(packed_df):
        content, doc_ids, offsets = sequences[sequence]
        assert (
            content[4 * offset : 4 * (offset + length)] == ids
            and doc_ids[offsets.index(offset)] == doc_id
        )
