from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import expected_remaining_words, split_words
from tests.llm.corpora import documents, make_edge_case_documents, random_words
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import post, queries, substrings
from tonebridge.llm.post import MAX_FAN_OUT, ShuffleChannel
from tonebridge.llm.substrings import remove_repeats
from tonebridge.llm.words import TokenizedTexts


def assert_matches_brute_force(df, window=13):
    input_rows = collect_rows(df)
    output_rows = collect_rows(remove_repeats(df, window))
    assert_same_rows(
        [
            (doc_id, n_words, split_words(text))
            for doc_id, text, n_words, *_ in output_rows
        ],
        expected_remaining_words(input_rows, window),
    )
    words = {doc_id: split_words(text) for doc_id, text in input_rows}
    for doc_id, text, n_words, n_removed, repeats in output_rows:
        assert n_removed == n_words - len(split_words(text)) and (
            n_removed or (doc_id, text) in input_rows
        )
        for start, length, source_id, source_start in map(dict.values, repeats):
            assert source_id < doc_id and length >= window
            assert (
                words[doc_id][start : start + length]
                == words[source_id][source_start : source_start + length]
            )


def test_repeated_passages_query_matches_reference_sql(spark, corpus_dir, sql):
    assert_same_rows(
        queries.repeated_passages(spark, corpus_dir), sql(queries.REPEATED_PASSAGES_SQL)
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_brute_force(make_edge_case_documents(spark))
    assert_matches_brute_force(documents(spark, []))


def test_detects_13_word_but_not_12_word_repeats_at_every_alignment(spark):
    rows = []
    for seed, (size, first_offset, second_offset) in enumerate(
        (s, a, b) for s in (12, 13) for a in range(8) for b in range(8)
    ):
        passage = random_words(size, seed)
        rows.append(random_words(first_offset, 1_000 + seed) + passage)
        rows.append(
            random_words(second_offset, 2_000 + seed)
            + passage
            + ["end"] * (first_offset % 2)
        )
    assert_matches_brute_force(documents(spark, enumerate(rows)))


@pytest.mark.parametrize("window", [1, 4, 13])
def test_handles_hot_anchor_keys_from_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.getrandbits(60), rng.choices("ab", k=rng.randrange(60)))
        for _ in range(400)
    ]
    assert_matches_brute_force(documents(spark, rows), window)


def test_shared_passage_is_one_maximal_repeat_of_first_document(spark):
    passage = " ".join(random_words(60, 0))
    rows = [
        (n, f"head{n}\t{'x ' * (n % 7)}y{n}\n{passage}\n\ntail{n}  end")
        for n in range(300)
    ]
    df = documents(spark, rows).withColumns(
        {"chunk": F.lit("kept"), "n_words": F.lit("gone"), "a.b": F.lit(1)}
    )
    cleaned_df = remove_repeats(df, 13)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "chunk",
        "a.b",
        "n_words",
        "n_removed",
        "repeats",
    ]
    for n, text, chunk, _, _, _, repeats in collect_rows(cleaned_df):
        assert chunk == "kept" and text == (
            rows[n][1].replace(f"{passage}\n\n", "") if n else rows[0][1]
        )
        assert repeats == (
            [{"start": 2 + n % 7, "length": 60, "source_id": 0, "source_start": 2}]
            if n
            else []
        )


def test_texts_are_shuffled_once(spark, corpus_dir):
    result_df = queries.repeated_passages(spark, corpus_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_hash_collisions_are_not_treated_as_repeats(spark):
    # The second word was constructed to collide with the first.
    colliding_words = ["internationalise", "xznuvlfeZ7Wdgqbf"]
    assert len(set(TokenizedTexts.of(pa.array(colliding_words)).hashes())) == 1
    sizes = enumerate([(6, 6), (20, 5), (14, 30)])
    texts = [
        [*random_words(n_before, n), word, *random_words(n_after, 10 + n)]
        for n, (n_before, n_after) in sizes
        for word in colliding_words
    ]
    assert_matches_brute_force(documents(spark, enumerate(texts)))


def test_repeat_can_span_multiple_source_rows_with_same_id(spark, monkeypatch):
    monkeypatch.setattr(substrings, "cores", lambda _: 0)
    passage = random_words(40, 0)
    rows = [(1, passage[:25]), (1, random_words(13, 1) + passage[13:]), (2, passage)]
    assert sorted(
        row[3] for row in collect_rows(remove_repeats(documents(spark, rows), 13))
    ) == [0, 0, 40]


@pytest.mark.parametrize("receivers", [60, 125_000, 12_500_000, 10**9])
def test_sender_fan_out_is_bounded_for_any_receiver_count(receivers):
    receiver_ids = np.random.default_rng(0).integers(0, receivers, 600_000)
    messages = ShuffleChannel(receivers, ({"values": "long"},)).pack(
        (receiver_ids, receiver_ids)
    )
    assert len(messages) <= MAX_FAN_OUT and np.array_equal(
        np.sort(*post.unpack_messages(messages, "values")), np.sort(receiver_ids)
    )


def test_multi_hop_shuffle_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(post, "MAX_FAN_OUT", 4)
    rows = [
        (
            n,
            random_words(n % 9, 100 + n)
            + random_words(20 + n % 11, n % 7)
            + random_words(n % 5, 300 + n),
        )
        for n in range(150)
    ]
    assert_matches_brute_force(documents(spark, rows))
