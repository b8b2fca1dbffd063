from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import split_words
from tests.llm.corpora import make_edge_case_documents
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries
from tonebridge.llm.mixing import (
    MixSettings,
    document_sizes,
    interleave,
    mix,
    mix_report,
    compute_mix_amounts,
    source_targets,
    weights_by_size,
    round_robin_weights,
)
from tonebridge.plans.literals import dataframe_from_rows


def corpus(spark, rows):
    return dataframe_from_rows(spark, rows, "doc_id long, text string, source string")


def reference_round_robin_weights(rows):
    sources = sorted(
        {source for *_, source in rows}, key=lambda source: (source is None, source)
    )
    return {source: 1 + n % 3 for n, source in enumerate(sources)}


def reference_targets(sizes, weights):
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: Fraction(
                remaining_budget * weights[source], sum(map(weights.get, uncapped))
            )
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_valid_round_robin_mix(result_df, rows):
    doc_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_targets(source_sizes, reference_round_robin_weights(rows))
    actual = result_df.collect()
    expected = [
        (doc_id, size, source_sizes[source], float(targets[source]))
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        max_group_size = max(
            size * n for (_, size), n in Counter(row[:2] for row in source_rows).items()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_group_size / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / max(source_sizes[source], 1)) < 1
            for row in source_rows
        )
    return actual


def compute_round_robin_amounts(df, settings=MixSettings()):
    sizes_df = document_sizes(df)
    return compute_mix_amounts(
        sizes_df, round_robin_weights(sizes_df, (1, 2, 3)), settings
    )


def test_mixes_documents_table_without_python_tasks(
    spark, corpus_dir, sql, monkeypatch
):
    for name in ("mapInArrow", "mapInPandas", "toArrow", "rdd"):
        monkeypatch.setattr(type(spark.range(0)), name, None)
    result_df = queries.mixed_sources(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert_valid_round_robin_mix(
        result_df, sql("SELECT doc_id, text, source FROM documents")
    )


def test_cascading_caps_with_skewed_source_are_independent_of_partitioning(
    spark, setting, nothing_fits_broadcast
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, "w " * (1 + n % 17), "hot" if n % 2 else f"s{int(n**0.5)}")
        for n in range(4_000)
    ]
    baseline = assert_valid_round_robin_mix(
        compute_round_robin_amounts(corpus(spark, rows)), rows
    )
    assert (
        5
        < len({row.source for row in baseline if row.target == 3 * row.source_size})
        < 60
    )
    assert_same_rows(
        compute_round_robin_amounts(corpus(spark, rows[::-1]).repartition(5)),
        map(tuple, baseline),
        tolerance=0,
    )
    assert set(
        compute_round_robin_amounts(corpus(spark, rows), MixSettings(seed=1)).collect()
    ) != set(baseline)


@pytest.mark.parametrize("count", [0, 3, 99])
def test_handles_edge_cases_and_sorts_sources_by_code_point(spark, count):
    sources = [None, "", "￿", "😀", "B", "a", "é"]
    edge_case_rows = sorted(
        collect_rows(make_edge_case_documents(spark)), key=lambda row: len(row[1] or "")
    )
    rows = [
        (doc_id, text, sources[(doc_id or 0) % 7])
        for doc_id, text in edge_case_rows[:count]
    ]
    assert_valid_round_robin_mix(
        compute_round_robin_amounts(
            corpus(spark, rows).withColumn("size", F.lit("unrelated"))
        ),
        rows,
    )


def test_mix_repeats_rows_and_preserves_all_columns(spark):
    rows = [(n, "two words", "large") for n in range(16)] + [
        (n, "two words", None) for n in range(16, 20)
    ]
    conflicting_columns = {
        name: F.lit("unrelated")
        for name in ("size", "cut", "row", "target", "epochs", "a.b")
    }
    documents_df = corpus(spark, rows).withColumns(conflicting_columns)
    mixed_df = mix(
        documents_df,
        dataframe_from_rows(
            spark, [("large", 1), (None, 1)], "source string, weight int"
        ),
    )
    actual = collect_rows(mixed_df)
    assert mixed_df.columns == [*documents_df.columns, "epoch"] and {
        row[:-1] for row in actual
    } <= set(collect_rows(documents_df))
    assert Counter((row[2], row[-1]) for row in actual) == {
        ("large", 0): 10,
        (None, 0): 4,
        (None, 1): 4,
        (None, 2): 2,
    }


def test_interleave_spreads_sources_evenly_without_overlapping_epochs(spark):
    rows = [(n, "two words", "large" if n % 5 else None) for n in range(10_000)] + [
        (None, None, "unweighted")
    ]
    weights_df = dataframe_from_rows(
        spark, [("large", 1), (None, 1)], "source string, weight int"
    )
    interleaved_df = interleave(
        corpus(spark, rows).withColumn("progress", F.lit("unrelated")), weights_df
    )
    assert interleaved_df.columns == ["doc_id", "text", "source", "epoch", "progress"]
    ordered_rows = sorted(interleaved_df.collect(), key=lambda row: row.progress)
    assert Counter(row.source for row in ordered_rows) == {"large": 5_000, None: 5_000}
    quintile_counts = Counter(
        (int(5 * row.progress), row.source) for row in ordered_rows
    )
    assert len(quintile_counts) == 10 and all(
        900 < count < 1_100 for count in quintile_counts.values()
    )
    small_source_ids = [row.doc_id for row in ordered_rows if row.source is None]
    first_epoch = small_source_ids[:2_000]
    second_epoch = small_source_ids[2_000:4_000]
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(0, 10_000, 5))


def test_unweighted_sources_get_zero_target_even_when_under_budget(spark):
    sizes_df = document_sizes(
        corpus(spark, [(n, "w " * 10, source) for n, source in enumerate("abcde")])
    )
    weight_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 0.0),
        ("c", None),
        ("d", float("nan")),
        ("absent", 9.0),
    ]
    targets_df = source_targets(
        sizes_df,
        dataframe_from_rows(spark, weight_rows, "source string, weight double"),
        MixSettings(max_epochs=2.5),
    )
    assert dict(collect_rows(targets_df.select("source", "target"))) == {
        "a": 25.0
    } | dict.fromkeys("bcde", 0.0)


def test_mix_and_report_with_token_counts_and_smoothed_weights(spark):
    sizes = (
        [("large", 10)] * 81
        + [(None, 10)] * 16
        + [("tiny", 10), ("void", None), ("void", -4)]
    )
    df = dataframe_from_rows(
        spark,
        [(n, *row) for n, row in enumerate(sizes)],
        "doc_id long, source string, size int",
    )
    settings = MixSettings(size_column="size")
    sizes_df = document_sizes(df, settings)
    weights_df = weights_by_size(sizes_df, 0.5)
    # The weight ratio is 9:4:1. The tiny source is capped at 30, and the others share the remaining 950.
    expected = [
        ("large", 810, 950 * 9 / 13, 660, 66 / 81, 81, 15),
        (None, 160, 950 * 4 / 13, 290, 29 / 16, 16, 0),
        ("tiny", 10, 30.0, 30, 3.0, 1, 0),
        ("void", 0, 0.0, 0, None, 2, 2),
    ]
    assert_same_rows(
        mix_report(compute_mix_amounts(sizes_df, weights_df, settings)), expected
    )
    assert_same_rows(
        mix(df, weights_df, settings).groupBy("source").count(),
        [("large", 66), (None, 29), ("tiny", 3)],
    )
