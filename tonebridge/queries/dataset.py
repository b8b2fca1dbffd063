"""Input tables and derived data shared across queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.text import tokenize_chars, tokenize_words
from tonebridge.operators.lexicon import build_lexicon, embed_lexicon
from tonebridge.operators.segmentation import Segmenter
from tonebridge.plans.workspace import scratch_path
from tonebridge.sources.landing import write_files
from tonebridge.sources.model_store import WeightTable
from tonebridge.sources.tables import Tables


class Dataset(Tables):
    """The standard tables, with helpers for commonly derived data."""

    @cached_property
    def weights(self) -> WeightTable:
        return WeightTable(self["model_weights"])

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self["zh_dictionary"])

    def english_words(self) -> DataFrame:
        """Return ``review_id`` and all ``tokens`` for each English review."""
        return self.spread("en_reviews").select(
            "review_id", tokenize_words("review_text").alias("tokens")
        )

    def chinese_words(self) -> DataFrame:
        """Return ``review_id`` and word-segmented ``tokens`` for each Chinese review."""
        return self.segmenter.segment(self._chinese_texts(), "content").drop("content")

    def chinese_chars(self) -> DataFrame:
        """Return ``review_id`` and character-level ``tokens`` for each Chinese review."""
        return self._chinese_texts().select(
            "review_id", tokenize_chars("content").alias("tokens")
        )

    def lexicon(self) -> DataFrame:
        return build_lexicon(self["wordsim"], self["glossary"])

    def vector_pairs(self) -> DataFrame:
        return embed_lexicon(self.lexicon(), self["zh_vectors"], self["en_vectors"])

    def output(self, name: str) -> str:
        """Return a unique output path for a job."""
        return scratch_path(self.spark, name)

    def landed(self, kind: str) -> str:
        """Write the landing files of the given ``kind`` to a new directory and return its path."""
        landing_dir = self.output(kind)
        write_files(self["landing_files"].filter(F.col("kind") == kind), landing_dir)
        return landing_dir

    def _chinese_texts(self) -> DataFrame:
        return self.spread("zh_reviews").select("review_id", "content")


LABELLED_REVIEWS_SQL = """
SELECT review_id, review_text, (overall > 3)::INTEGER AS label
FROM en_reviews
WHERE review_text IS NOT NULL AND overall <> 3 AND NOT isnan(overall)
"""

ENGLISH_WORDS_SQL = r"""
SELECT review_id, regexp_extract_all(review_text, '[\p{L}\p{N}]+|[^\p{L}\p{N} \t\r\n]') AS tokens FROM en_reviews
"""

OFFERED_PAIRS_SQL = """
SELECT 'wordsim' AS source, cn1 AS src_word, en1 AS tgt_word, NULL::BIGINT AS line_id FROM wordsim
UNION ALL SELECT 'wordsim', cn2, en2, NULL FROM wordsim
UNION ALL SELECT 'glossary', cn1, string_split(en1, ',')[1], line_id FROM glossary
"""

LEXICON_SQL = f"SELECT DISTINCT src_word, tgt_word FROM ({OFFERED_PAIRS_SQL}) WHERE src_word <> '' AND tgt_word <> ''"

VECTOR_PAIRS_SQL = f"""
SELECT src_word, tgt_word, zh.vector AS src_vector, en.vector AS tgt_vector
FROM ({LEXICON_SQL}) JOIN zh_vectors zh ON zh.word = src_word JOIN en_vectors en ON en.word = tgt_word
"""
