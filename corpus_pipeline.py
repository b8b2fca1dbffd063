"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` holds the
``documents`` and ``labels`` tables used to train the classifiers. All stages but the last preserve the input columns.
Texts are never truncated, and empty input produces empty output.

Calling a stage directly leaves an Arrow batch size limit set on the session (see ``configure_arrow_batch_size``),
because its plan is evaluated lazily. ``run`` restores the session configuration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.llm import queries
from tonebridge.llm.near_duplicates import drop_near_duplicates
from tonebridge.llm.quality import drop_low_quality
from tonebridge.llm.substrings import remove_repeats
from tonebridge.llm.toxicity import filter_toxic_documents
from tonebridge.llm.words import BATCH_BYTES, BATCH_SETTING, configure_arrow_batch_size
from tonebridge.plans.checksums import table_checksum
from tonebridge.plans.sizing import spread
from tonebridge.plans.workspace import scratch_path, override_setting
from tonebridge.sources.files import read_json, write_json

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including all rows whose text is null or has no words.

    Rows are scored independently, so duplicates are all kept or all dropped. Preserves all columns regardless of name.
    """
    configure_arrow_batch_size(spark)
    return drop_low_quality(
        spread(docs, "doc_id"),
        queries.quality_model(spark, sf_dir),
        queries.QUALITY.threshold,
    )


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the toxicity classifier. Null text is scored as an empty string.

    Rows are scored independently, so duplicates are all kept or all dropped. Preserves all columns regardless of name.
    """
    configure_arrow_batch_size(spark)
    return filter_toxic_documents(
        spread(docs, "doc_id"),
        queries.toxicity_model(spark, sf_dir),
        queries.TOXICITY.threshold,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with no words or a null id are kept.

    Rows that share an id are deduplicated to one row. Preserves all columns regardless of name.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(spread(docs, "doc_id"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute ``n_chars`` for changed texts.

    No rows are dropped, even if their text becomes empty, and null text stays null. Rows that share an id are not
    deduplicated against each other. Preserves all columns regardless of name.
    """
    configure_arrow_batch_size(spark)
    passthrough = F.struct("*").withField("text", F.lit("")).alias("rest")
    cleaned = remove_repeats(
        docs.select("doc_id", "text", passthrough), queries.REPEAT_WINDOW
    )
    row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, F.length("text")).otherwise(row["n_chars"]),
        )
    return cleaned.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to 1024-token sequences. Null or empty text yields only the end-of-document token.

    Duplicate rows and rows with a null id are packed like any other. Columns other than id and text are dropped.
    """
    configure_arrow_batch_size(spark)
    return queries.packing_plan(docs)


STAGES = [
    ("quality", filter_low_quality),
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    write_sequences: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``output_dir/<stage>`` for the next stage to read.

    ``output_dir`` defaults to a new directory in the shared scratch space. Setting it makes the run resumable:
    stages already completed for the same documents and labels are skipped. ``write_sequences`` also writes the packed
    token ids to ``output_dir/sequences``.
    """
    docs = queries.table(spark, sf_dir, "documents")
    base_dir = output_dir or scratch_path(spark, "corpus")
    lineage = (
        [
            _checksum(queries.table(spark, sf_dir, name))
            for name in ("documents", "labels")
        ]
        if output_dir
        else []
    )

    def materialize_stage(name: str, stage: Stage, stage_input: DataFrame) -> DataFrame:
        lineage.append(name)
        # The lineage file is written last and inside the table directory, so overwriting the table also removes it.
        table_path = f"{base_dir}/{name}"
        lineage_path = f"{base_dir}/{name}/_lineage.json"
        if read_json(spark, lineage_path) != {"lineage": lineage}:
            stage(spark, stage_input, sf_dir).write.parquet(
                table_path, mode="overwrite"
            )
            write_json(spark, lineage_path, {"lineage": lineage})
        return spark.read.parquet(table_path)

    with override_setting(
        spark, BATCH_SETTING, spark.conf.get(BATCH_SETTING, None) or str(BATCH_BYTES)
    ):
        for name, stage in STAGES:
            stage_input, docs = docs, materialize_stage(name, stage, docs)
        if write_sequences:
            materialize_stage(
                "sequences",
                lambda _, cleaned, __: queries.token_sequences(cleaned),
                stage_input,
            )
    return docs


def _checksum(df: DataFrame) -> str:
    return table_checksum(df.select(F.to_json(F.struct("*")).alias("row")))
