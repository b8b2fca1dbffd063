"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.llm.bpe import BytePairTokenizer, token_count
from tonebridge.llm.lexical_search import Bm25, rank_documents
from tonebridge.llm.mixing import (
    MixSettings,
    document_sizes,
    compute_mix_amounts,
    round_robin_weights,
)
from tonebridge.llm.near_duplicates import near_duplicate_groups
from tonebridge.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tonebridge.llm.quality import QualityModel, fit_quality
from tonebridge.llm.resampling import (
    SamplingSettings,
    FeatureSettings,
    importance_ranks,
)
from tonebridge.llm.substrings import remove_repeats
from tonebridge.llm.top_k import quantize, top_k
from tonebridge.llm.toxicity import ToxicityModel, fit_toxicity
from tonebridge.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from tonebridge.llm.warc import build_archive_catalog, read_archive, write_archive
from tonebridge.plans.sizing import spread
from tonebridge.plans.workspace import scratch_path

REPEAT_WINDOW = 13
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


@dataclass(frozen=True)
class LabelSettings:
    """A classifier's target column in ``labels``, holdout fold and decision threshold."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        train_df = table(spark, data_dir, "labels").filter(~self.held_out())
        return train_df.select("doc_id", F.col(self.column).alias("label"))

    def report(self, documents: DataFrame, score: Column) -> DataFrame:
        scored = documents.select(
            "doc_id", self.held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )


TOXICITY = LabelSettings("toxic", folds=3, held_out_fold=1, threshold=0.7)
QUALITY = LabelSettings("quality", folds=5, held_out_fold=0, threshold=0.3)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load a tokenizer file from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairTokenizer(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        table(spark, data_dir, "documents"), TOXICITY.training_labels(spark, data_dir)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality(
        table(spark, data_dir, "documents"), QUALITY.training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` from a toxicity model trained on two thirds of the labels."""
    return TOXICITY.report(
        _load_texts(spark, data_dir), toxicity_model(spark, data_dir).score("text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` from a quality model trained on four fifths of the labels."""
    return QUALITY.report(
        _load_texts(spark, data_dir), quality_model(spark, data_dir).score("text")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    word_tokenizer = tokenizer(spark, "word_bpe_49k.json")
    encoded = _load_texts(spark, data_dir).select(
        "doc_id", word_tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(word_tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared scratch directory, read it back and return its catalog."""
    archive_dir = scratch_path(spark, "archive")
    write_archive(table(spark, data_dir, "pages"), archive_dir)
    return build_archive_catalog(read_archive(spark, archive_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, quantizing to steps of 1/1024."""
    embeddings = spread(
        table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "vec_id"
    )
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document chunk's placement in a 1024-token sequence, with a checksum of its token ids."""
    chunks = (
        _build_token_pieces(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS, documents.count())


def token_sequences(documents: DataFrame) -> DataFrame:
    """Build the token sequences described by ``packing_plan``, as ``sequence_id, ids, doc_ids, offsets``."""
    return assemble_sequences(
        pack_pieces(_build_token_pieces(documents), SEQUENCE_TOKENS, documents.count())
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (75% similarity on 5-word shingles) and whether it is retained."""
    return near_duplicate_groups(_load_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a hash of the remaining words."""
    deduplicated = remove_repeats(
        table(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_WINDOW
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= total AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in ``URL_RULES``, falling back to host trust and distrust."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 25% sample."""
    sampling = SamplingSettings(percent=25, min_words=20, seed=7)
    features = FeatureSettings(max_words=2, buckets=10_000)
    return importance_ranks(
        _load_texts(spark, data_dir),
        table(spark, data_dir, "benchmark"),
        sampling,
        features,
    )


# DuckDB has no CRC-32 function, so compute it bit by bit with the reflected polynomial 0xEDB88320.
RESAMPLED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT text FROM benchmark)
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS next_word FROM texts
), features AS (
    SELECT doc_id, word AS feature FROM words
    UNION ALL SELECT doc_id, word || ' ' || next_word FROM words WHERE next_word IS NOT NULL
), hashed AS (
    SELECT feature, xor(4294967295, list_reduce(
        list_transform(range(bit_length(bits)), lambda n: get_bit(bits, xor(n, 7)::INT)::BIGINT),
        lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT feature, encode(feature)::BIT AS bits FROM features)
), counts AS (
    SELECT bucket, count(doc_id) AS s, count(*) - count(doc_id) AS t
    FROM features JOIN hashed USING (feature) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM features JOIN hashed USING (feature) JOIN gains USING (bucket) GROUP BY doc_id
), scored AS (
    SELECT doc_id, len(words) >= 20 AS eligible, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight,
           coalesce(weight, 0)
           + floor(-1000 * ln(-ln((('0x' || sha256('7:' || doc_id)[:8])::BIGINT + 0.5) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weighed USING (doc_id) WHERE doc_id IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
           25 * count(*) OVER (PARTITION BY eligible) // 100 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= n_drawn THEN place END AS rank FROM placed
"""


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return rank_documents(
        table(spark, data_dir, "benchmark"),
        _load_texts(spark, data_dir),
        20,
        Bm25(k1=12, b=25),
    )


RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT DISTINCT item_id, text FROM benchmark)
), held AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM held
), scored AS (
    SELECT item_id, held.doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_documents // n_terms))))::BIGINT AS score
    FROM terms JOIN held USING (term), corpus
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
"""


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix with round-robin source weights of 1, 2 and 3."""
    doc_sizes = document_sizes(table(spark, data_dir, "documents"))
    return compute_mix_amounts(
        doc_sizes,
        round_robin_weights(doc_sizes, (1, 2, 3)),
        MixSettings(budget=1.0, max_epochs=3),
    )


def _build_token_pieces(documents: DataFrame) -> DataFrame:
    token_ids = tokenizer(documents.sparkSession, "byte_bpe_50k.json").encode("text")
    encoded = spread(documents.select("doc_id", "text"), "doc_id").select(
        "doc_id", token_ids.alias("ids")
    )
    return split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
