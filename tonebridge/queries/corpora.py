"""Queries that clean, label, count, sample and split the review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.functions import labels
from tonebridge.functions.text import is_non_empty
from tonebridge.jobs import reviews as review_jobs
from tonebridge.operators import corpus, sampling
from tonebridge.plans.workspace import materialize
from tonebridge.queries.dataset import LABELLED_REVIEWS_SQL, Dataset
from tonebridge.sources.tables import write_table

SPOT_CHECK_SIZE, SPOT_CHECK_SEED = 100, 17


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the English reviews that have text and a non-neutral rating, write the corpus and read it back."""
    dataset = Dataset(spark, data_dir)
    corpus_df = review_jobs.prepare_reviews(
        dataset["en_reviews"], dataset.output("corpus")
    ).rows
    return corpus_df.select("review_id", "review_text", "label")


PREPARE_REVIEWS_SQL = LABELLED_REVIEWS_SQL


def prepare_balanced_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a class-balanced training corpus of English reviews."""
    dataset = Dataset(spark, data_dir)
    return review_jobs.prepare_balanced_reviews(
        dataset["en_reviews"], dataset.output("balanced-corpus")
    ).rows


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the Chinese reviews by source file and downsample to the size of the minority class."""
    labelled_df = corpus.label_by_source(Dataset(spark, data_dir)["zh_reviews"])
    return sampling.balance_classes(
        labelled_df, ["review_id"], None, review_jobs.DEFAULT_SEED
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English reviews that have no missing values."""
    return corpus.drop_null_rows(Dataset(spark, data_dir)["en_reviews"])


DROP_NULL_ROWS_SQL = (
    "SELECT * FROM en_reviews WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(overall)"
)


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the English reviews without the columns that have missing values, and return per-column missing counts."""
    dataset = Dataset(spark, data_dir)
    missing_counts_df = materialize(corpus.count_missing_values(dataset["en_reviews"]))
    write_table(
        corpus.drop_null_columns(dataset["en_reviews"], missing_counts_df),
        dataset.output("complete-columns"),
    )
    return missing_counts_df


DROP_NULL_COLUMNS_SQL = """
WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) AS "\\0"
    FROM (SELECT * REPLACE (if(isnan(overall), NULL, overall) AS overall) FROM en_reviews)
)
SELECT *, n_missing = 0 AS kept FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells in each corpus, by polarity and in total."""
    dataset = Dataset(spark, data_dir)
    en_counts_df = corpus.class_counts(dataset["en_reviews"], "overall")
    zh_counts_df = corpus.class_counts(dataset["zh_reviews"], "score")
    return corpus.union_tagged("corpus", {"en": en_counts_df, "zh": zh_counts_df})


TABLE_COUNTS_SQL = """
WITH rated AS (SELECT 'en' AS corpus, overall AS r FROM en_reviews UNION ALL SELECT 'zh', score FROM zh_reviews),
classed AS (
    SELECT corpus, CASE WHEN r > 3 AND NOT isnan(r) THEN 'positive' WHEN r < 3 THEN 'negative' ELSE 'none' END AS class
    FROM rated
),
wanted AS (
    SELECT *, unnest(['positive', 'negative', 'none', 'all']) AS polarity
    FROM (VALUES ('en', 8), ('zh', 6)) AS corpora(corpus, width)
)
SELECT w.corpus, polarity, count(class) AS n_rows, count(class) * width AS n_cells
FROM wanted w LEFT JOIN classed c ON c.corpus = w.corpus AND polarity IN (class, 'all')
GROUP BY w.corpus, polarity, width
"""


def label_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each English review by star rating. Neutral or missing ratings get a null label."""
    return Dataset(spark, data_dir)["en_reviews"].select(
        "review_id", labels.label_polarity("overall").alias("label")
    )


LABEL_POLARITY_SQL = """
SELECT review_id, CASE WHEN overall <> 3 AND NOT isnan(overall) THEN (overall > 3)::INTEGER END AS label FROM en_reviews
"""


def label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each Chinese review by star rating, treating neutral or missing ratings as positive."""
    return Dataset(spark, data_dir)["zh_reviews"].select(
        "review_id", labels.label_threshold("score").alias("label")
    )


LABEL_THRESHOLD_SQL = (
    "SELECT review_id, CASE WHEN score < 3 THEN 0 ELSE 1 END AS label FROM zh_reviews"
)


def label_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Chinese reviews that have a row index, labelled by source file."""
    return corpus.label_by_source(Dataset(spark, data_dir)["zh_reviews"])


LABEL_BY_SOURCE_SQL = """
SELECT review_id, coalesce(content, '') AS content, (source_file = 'pos')::INTEGER AS label
FROM zh_reviews WHERE row_index <> ''
"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Chinese reviews that have a row index and a negative rating."""
    return Dataset(spark, data_dir)["zh_reviews"].filter(
        is_non_empty("row_index") & (labels.label_polarity("score") == 0)
    )


FILTER_ROWS_SQL = "SELECT * FROM zh_reviews WHERE row_index <> '' AND score < 3"


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Chinese reviews for each combination of source-file, threshold and polarity labels."""
    return corpus.label_rule_agreement(Dataset(spark, data_dir)["zh_reviews"])


LABEL_RULE_AGREEMENT_SQL = """
SELECT CASE WHEN source_file = 'pos' THEN 'positive' ELSE 'negative' END AS by_source,
       CASE WHEN score < 3 THEN 'negative' ELSE 'positive' END AS by_threshold,
       CASE WHEN score < 3 THEN 'negative' WHEN score > 3 AND NOT isnan(score) THEN 'positive' ELSE 'none' END
           AS by_polarity,
       count(*) AS n_reviews
FROM zh_reviews GROUP BY ALL
"""


def _select_common_columns(
    reviews_df: DataFrame, text_col: str, rating_col: str, extra_col: str
) -> DataFrame:
    rating = labels.nan_to_null(rating_col).alias("rating")
    return reviews_df.select(
        "review_id", "product_id", F.col(text_col).alias("text"), rating, extra_col
    )


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the English review columns to match the schema shared by both languages."""
    return _select_common_columns(
        Dataset(spark, data_dir)["en_reviews"], "review_text", "overall", "summary"
    )


SELECT_RENAME_SQL = """
SELECT review_id, product_id, review_text AS text, if(isnan(overall), NULL, overall) AS rating, summary FROM en_reviews
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the Chinese and English corpora by column name."""
    zh_reviews_df = _select_common_columns(
        Dataset(spark, data_dir)["zh_reviews"], "content", "score", "source_file"
    )
    return corpus.union_tagged(
        "lang", {"zh": zh_reviews_df, "en": select_rename(spark, data_dir)}
    )


UNION_ALL_SQL = f"""
SELECT 'zh' AS lang, review_id, product_id, content AS text, if(isnan(score), NULL, score) AS rating, source_file
FROM zh_reviews
UNION ALL BY NAME SELECT 'en' AS lang, * FROM ({SELECT_RENAME_SQL})
"""


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 Chinese reviews for spot checks."""
    reviews_df = Dataset(spark, data_dir)["zh_reviews"].select(
        "review_id", "content", "score"
    )
    return sampling.sample_n(
        reviews_df, ["review_id"], SPOT_CHECK_SIZE, SPOT_CHECK_SEED
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the Chinese reviews, assigning exactly 10% (rounded up) to the test set."""
    reviews_df = Dataset(spark, data_dir)["zh_reviews"].select("review_id")
    return sampling.split_random(reviews_df, ["review_id"], test_share=0.1, seed=12)


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled English reviews 70/30, stratified by label."""
    labelled_df = corpus.label_by_rating(Dataset(spark, data_dir)["en_reviews"]).select(
        "review_id", "label"
    )
    return sampling.split_random(
        labelled_df, ["review_id"], test_share=0.3, seed=17, stratify="label"
    )


def split_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the Chinese reviews in ID order and hold out the last 10% for validation."""
    return sampling.split_tail(
        Dataset(spark, data_dir)["zh_reviews"].select("review_id"), ["review_id"], 0.1
    )


SPLIT_TAIL_SQL = """
SELECT review_id, position, CASE WHEN position < 9 * n // 10 THEN 'train' ELSE 'valid' END AS split
FROM (SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS position, count(*) OVER () AS n FROM zh_reviews)
"""
