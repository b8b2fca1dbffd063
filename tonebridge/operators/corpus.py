"""Labelling, cleaning and counting review tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tonebridge.functions.labels import (
    label_polarity,
    label_source,
    label_threshold,
    polarity_name,
)
from tonebridge.functions.text import is_non_empty


def label_by_rating(
    reviews: DataFrame, text_col: str = "review_text", rating_col: str = "overall"
) -> DataFrame:
    """Add the rating's polarity as ``label``, dropping reviews with null text or no polarity."""
    return reviews.withColumn("label", label_polarity(rating_col)).filter(
        F.isnotnull(text_col) & F.isnotnull("label")
    )


def label_by_source(reviews: DataFrame) -> DataFrame:
    """Label Chinese reviews by source file. Rows without an index are stray headers or fragments and are dropped."""
    return reviews.filter(is_non_empty("row_index")).select(
        "review_id",
        F.coalesce("content", F.lit("")).alias("content"),
        label_source("source_file").alias("label"),
    )


def label_rule_agreement(reviews: DataFrame) -> DataFrame:
    """Count Chinese reviews for each combination of labels from the three labelling rules."""
    return reviews.groupBy(
        polarity_name(label_source("source_file")).alias("by_source"),
        polarity_name(label_threshold("score")).alias("by_threshold"),
        polarity_name(label_polarity("score")).alias("by_polarity"),
    ).agg(F.count("*").alias("n_reviews"))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, checking only ``subset`` if given."""
    return df.na.drop("any", subset=subset)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column in a single scan. ``kept`` flags columns with no missing values."""

    def is_missing(field: StructField) -> Column:
        value = df[field.name]
        return (
            value.isNull() | F.isnan(value)
            if isinstance(field.dataType, FloatType | DoubleType)
            else value.isNull()
        )

    counts = df.agg(
        *(F.count_if(is_missing(field)).alias(field.name) for field in df.schema)
    )
    return counts.unpivot([], df.columns, "column_name", "n_missing").withColumn(
        "kept", F.col("n_missing") == 0
    )


def drop_null_columns(
    df: DataFrame, missing_counts: DataFrame | None = None
) -> DataFrame:
    """Drop columns that contain a null or NaN. Pass ``count_missing_values(df)`` if it is already computed."""
    missing_counts = (
        count_missing_values(df) if missing_counts is None else missing_counts
    )
    return df.drop(
        *(row.column_name for row in missing_counts.filter(~F.col("kept")).collect())
    )


def class_counts(reviews: DataFrame, rating_col: str) -> DataFrame:
    """Count rows and table cells per polarity and overall. A polarity with no rows is reported as 0."""
    polarity = polarity_name(label_polarity(rating_col))
    counts = reviews.agg(
        *(
            F.count_if(polarity == name).alias(name)
            for name in ("positive", "negative", "none")
        ),
        F.count("*").alias("all"),
    )
    by_class = counts.unpivot([], counts.columns, "polarity", "n_rows")
    return by_class.withColumn("n_cells", F.col("n_rows") * len(reviews.columns))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(tag_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading ``tag_col`` column that names each row's source DataFrame."""
    return union_all(
        *(df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items())
    )
