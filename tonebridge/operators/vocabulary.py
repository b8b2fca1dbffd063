"""Build vocabularies from a corpus, extend them, and measure their coverage.

``docs`` is a DataFrame with a ``tokens`` array per row. ``vectors`` has the columns word_id, word and vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.text import first_han_run
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.plans.lookup import semi_join_keys
from tonebridge.plans.ordering import with_position
from tonebridge.plans.workspace import materialize

START = "<s>"
END = "</s>"
PAD = "<pad>"
UNKNOWN = "<unk>"
# Id order of the special tokens when appended to a pretrained vocabulary or prepended to a corpus vocabulary.
APPENDED_SPECIALS = (START, END, PAD, UNKNOWN)
LEADING_SPECIALS = (PAD, UNKNOWN, START, END)

DEFAULT_DIM = 300
CHINESE_VOCABULARY_CAP = 60_000
ENGLISH_VOCABULARY_CAP = 1_000_000

# 2 ** 14 HyperLogLog registers give a relative standard error of 0.8%.
SKETCH_BITS = 14


def vector_dim(
    vectors: DataFrame, column: str = "vector", default: int = DEFAULT_DIM
) -> int:
    """Infer the vector dimension from the first row, or return ``default`` if the DataFrame is empty."""
    row = vectors.select(F.array_size(column)).first()
    return default if row is None else row[0]


def top_vocabulary(vectors: DataFrame, max_size: int) -> DataFrame:
    """Keep words whose position in the pretrained file (most frequent first) is below ``max_size``."""
    return vectors.filter(F.col("word_id") < max_size)


def explode_tokens(
    docs: DataFrame, *keep_cols: Column | str, tokens: Column | str = "tokens"
) -> DataFrame:
    """Return one row per token, with ``keep_cols``, the token's ``position`` in its document, and ``word``."""
    # For an inner explode Spark adds a filter on the array's size, which tokenizes every text a second time.
    exploded = docs.select(
        *keep_cols, F.posexplode_outer(tokens).alias("position", "word")
    )
    return exploded.filter(F.isnotnull("position"))


def filter_used_vectors(
    vectors: DataFrame, docs: DataFrame, tokens: str = "tokens", key: str = "word"
) -> DataFrame:
    """Keep the rows of ``vectors`` whose ``key`` occurs among the documents' tokens."""
    return semi_join_keys(
        vectors, explode_tokens(docs, tokens=tokens).select("word"), key
    )


def add_special_tokens(vectors: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Append missing special tokens with zero vectors. Returns the DataFrame and the ids of all four tokens."""
    max_id, *existing_ids = vectors.agg(
        F.max("word_id"),
        *(
            F.max(F.when(F.col("word") == word, F.col("word_id")))
            for word in APPENDED_SPECIALS
        ),
    ).first()
    ids = dict(zip(APPENDED_SPECIALS, existing_ids))
    missing_tokens = [word for word in APPENDED_SPECIALS if ids[word] is None]
    ids |= {
        word: n
        for n, word in enumerate(missing_tokens, 0 if max_id is None else max_id + 1)
    }
    zeros = [0.0] * vector_dim(vectors)
    rows = [(ids[word], word, zeros) for word in missing_tokens]
    special_vectors = dataframe_from_rows(
        vectors.sparkSession, rows, "word_id bigint, word string, vector array<float>"
    )
    return vectors.unionByName(special_vectors), ids


def build_vocabulary(docs: DataFrame, id_col: str) -> DataFrame:
    """Assign ids to the special tokens, then to each distinct token by first occurrence in ``id_col`` order."""
    first_occurrences = (
        explode_tokens(docs, id_col)
        .groupBy("word")
        .agg(
            F.min(id_col).alias("doc"),
            F.min_by("position", _token_sort_key(id_col)).alias("place"),
        )
    )
    numbered = with_position(materialize(first_occurrences), ["doc", "place"])
    specials = dataframe_from_rows(
        docs.sparkSession, enumerate(LEADING_SPECIALS), "word_id bigint, word string"
    )
    return numbered.select(
        "word", (F.col("position") + len(LEADING_SPECIALS)).alias("word_id")
    ).unionByName(specials)


def _token_sort_key(id_col: str) -> Column:
    """Pack (document, position) into one decimal. A struct would force a sort-based aggregation over every token."""
    return F.col(id_col).cast("decimal(20)") * (1 << 31) + F.col("position")


def flatten_tokens(docs: DataFrame, id_col: str) -> DataFrame:
    """Flatten tokens in ``id_col`` order, dropping ASCII spaces. Returns the global position, ``id_col`` and token."""
    filtered = materialize(
        docs.select(id_col, F.array_remove("tokens", " ").alias("tokens"))
    )
    non_empty = filtered.withColumn("n_tokens", F.array_size("tokens")).filter(
        F.col("n_tokens") > 0
    )
    return (
        with_position(non_empty, [id_col], span="n_tokens")
        .select("position", id_col, F.posexplode("tokens").alias("place", "token"))
        .select((F.col("position") + F.col("place")).alias("position"), id_col, "token")
    )


def extract_han(docs: DataFrame, id_col: str) -> DataFrame:
    """Extract the first run of Han characters from each token that has one, with the token's position."""
    han_runs = explode_tokens(docs, id_col).select(
        id_col, "position", first_han_run("word").alias("han_word")
    )
    return han_runs.filter(F.col("han_word") != "")


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct token as ``word``, with its occurrence count as ``freq``."""
    return explode_tokens(docs).groupBy("word").agg(F.count("*").alias("freq"))


def unknown_words(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return out-of-vocabulary tokens with their occurrence counts and document frequencies."""
    # Appending a document's distinct tokens to its token array gives both counts from one map-side aggregation.
    with_length = docs.withColumn("n_tokens", F.array_size("tokens"))
    exploded = explode_tokens(
        with_length, "n_tokens", tokens=F.concat("tokens", F.array_distinct("tokens"))
    )
    is_occurrence = F.col("position") < F.col("n_tokens")
    counts = exploded.groupBy("word").agg(
        F.count_if(is_occurrence).alias("n_occurrences"),
        F.count_if(~is_occurrence).alias("n_reviews"),
    )
    return _flag_known_words(counts, vectors).filter(F.isnull("known")).drop("known")


def coverage(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return one row with the corpus's token and distinct word counts, and how many of each have a vector."""
    totals = _flag_known_words(word_counts(docs), vectors).agg(
        F.coalesce(F.sum("freq"), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("freq"))), F.lit(0)).alias(
            "n_known"
        ),
        F.count("*").alias("n_words"),
        F.count("known").alias("n_known_words"),
    )
    return totals.withColumn("coverage", F.try_divide("n_known", "n_tokens"))


def _flag_known_words(words: DataFrame, vectors: DataFrame) -> DataFrame:
    return words.join(
        vectors.select("word", F.lit(True).alias("known")), "word", "left"
    )


def estimate_vocabulary_size(docs: DataFrame) -> DataFrame:
    """Return one row with the exact token count and a HyperLogLog distinct count, without shuffling tokens."""
    return explode_tokens(docs).agg(
        F.count("word").alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", SKETCH_BITS)).alias("n_words"),
    )
