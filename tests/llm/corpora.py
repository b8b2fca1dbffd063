"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tonebridge.plans.literals import dataframe_from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "\x00",
    "a\x00b \x1c\x1d c\x85d\xa0e\u3000f\u2028g",
    "Ünï ÜNÏ İstanbul ΟΔΟΣ ǅ ß ẞ e\u0301 é 𝔘 😀👨‍👩‍👧 \ufffd",
    "中文没有空格，也要处理。" * 40,
    "it's 'twas DON'T we'll 12,345.6 ½ ²×3÷4 é× \n\n\nx.\nY\n z  \n",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "x" * 5_000,
    "again " * 3_000,
]


def random_words(num_words: int, seed: int) -> list[str]:
    """Generate words from a vocabulary large enough that different seeds are unlikely to share a phrase."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5_000)}" for _ in range(num_words)]


def mutate_words(words: list[str], num_changes: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, where the text may also be a list of words."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return dataframe_from_rows(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a corpus with each edge-case text twice, a very long text, a duplicate row, and extreme and null ids."""
    long_doc = random_words(60_000, 1)
    extra_rows = [(doc_id, long_doc[:40]) for doc_id in (-(2**63), 2**63 - 1, None)]
    extra_rows += [(None, None), (500, long_doc[40:90]), (500, long_doc[40:90])]
    return documents(
        spark, [*enumerate(EDGE_CASE_TEXTS * 2), (100, long_doc), *extra_rows]
    )
