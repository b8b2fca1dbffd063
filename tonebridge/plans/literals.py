"""Create small DataFrames from local data. Using Arrow makes them local relations, read without a Python task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def dataframe_from_records(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from ``records``, keeping only the fields in the schema."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def dataframe_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows whose values are in schema order."""
    names = StructType.fromDDL(schema).names
    return dataframe_from_records(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )
