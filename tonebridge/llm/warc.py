"""Write pages to sharded WARC files and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning or cluster. This
makes commits idempotent: each task writes to a temporary path and renames it, so if two attempts both finish, either
file can be kept. The manifest is committed last, also by rename, and readers only see the files it lists.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonebridge.llm.warc_records import (
    BLANK_LINE,
    PAGE_ID_FIELD,
    digest,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from tonebridge.plans.ordering import bucketize
from tonebridge.plans.sizing import disable_broadcast, shuffle_partition_count
from tonebridge.plans.workspace import materialize, prepare_for_skew_join
from tonebridge.sources.files import (
    exists,
    make_directory,
    qualified_uri,
    rename,
    resolve_arrow_uri,
)

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, payload binary, "
    "payload_digest string, refers_to_record string"
)
# Target shard size as a fraction of total payload bytes, clamped to the limits below.
SHARD_FRACTION = 1 / 1024
MIN_SHARD_BYTES = 4 << 20
MAX_SHARD_BYTES = 8 << 30
SAMPLES_PER_SHARD = 32
READ_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Options for writing a WARC archive.

    ``max_file_bytes`` limits each file's compressed size; only a file with a single page can exceed it.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. ``date`` is the capture timestamp.
    """

    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 4
    min_shard_bytes: int = MIN_SHARD_BYTES


def write_archive(
    pages: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``), ordered by id, and return the manifest.

    The payload is the UTF-8 encoded html, or empty if it is null. Among pages with identical payloads, the one with
    the largest id is written as a response and the rest as revisit records; rows tied for that id are all responses.
    Null ids sort first, and a null or empty URL is written as ``about:blank``. Empty input produces an empty
    manifest. Raises ``FileExistsError`` if ``archive_dir`` already contains a manifest.

    Payloads are shuffled only once. Shard bounds and duplicates are computed from ids, sizes and digests.
    """
    spark = pages.sparkSession
    manifest_path = f"{archive_dir}/manifest"
    staging_path = f"{archive_dir}/_temporary/manifest-{uuid.uuid4().hex}"
    if exists(spark, manifest_path):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    make_directory(spark, f"{archive_dir}/_temporary")

    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    metadata = materialize(
        payloads.select(
            "page_id", "url", "content", F.octet_length("payload").alias("size")
        )
    )
    shard_bounds = _compute_shard_bounds(metadata, settings.min_shard_bytes)

    uri = qualified_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_rows in itertools.groupby(
            _iter_rows(batches), lambda row: row["shard"]
        ):
            manifest_entries = _write_files(
                _iter_gzip_members(shard_rows, settings), uri, shard_id, settings
            )
            yield pa.RecordBatch.from_pylist(list(manifest_entries), schema)

    (
        payloads.unionByName(
            _find_duplicate_payloads(metadata, settings.min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("shard", bucketize(F.col("page_id"), shard_bounds))
        .repartitionById(len(shard_bounds) + 1, "shard")
        .sortWithinPartitions("page_id", "content", F.col("original").isNull(), "url")
        .mapInArrow(write_shard, MANIFEST_SCHEMA)
        .write.parquet(staging_path)
    )
    rename(spark, staging_path, manifest_path)
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per committed file. Fails if the archive write did not complete."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's response and revisit records, streaming one file at a time.

    ``payload`` is null for revisits, and digests are base32 without the algorithm prefix. A digest mismatch or a
    missing record fails the job.
    """
    uri = qualified_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record for entry in _iter_rows(batches) for record in _read_file(uri, entry)
        ):
            buffer.append(record)
            buffered_bytes += 512 + len(record["payload"] or b"")
            if buffered_bytes >= READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return (
        read_manifest(spark, archive_dir)
        .repartition(shuffle_partition_count(spark))
        .mapInArrow(read_files, RECORD_SCHEMA)
    )


def build_archive_catalog(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each ``read_archive`` record.

    Each revisit is joined to its response to look up the payload size and the page id, returned as ``refers_to``.
    """
    payload_bytes = F.octet_length("payload").cast("long")
    metadata = materialize(
        records.withColumn("payload_bytes", payload_bytes).drop(
            "payload", "file", "url"
        )
    )
    responses = metadata.where(F.col("record_type") == "response")
    response_lookup = responses.select(
        F.col("record_id").alias("refers_to_record"),
        "payload_bytes",
        F.col("page_id").alias("refers_to"),
    )
    revisits = metadata.where(F.col("record_type") == "revisit").drop("payload_bytes")
    resolved_revisits = revisits.join(
        disable_broadcast(response_lookup), "refers_to_record", "left"
    )
    catalog = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return catalog.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _compute_shard_bounds(metadata: DataFrame, min_shard_bytes: int) -> list[int]:
    """Return the page ids that range-partition the pages into shards of roughly equal byte size.

    Spark's range partitioner draws a different sample on every run. This samples deterministically by hashing the
    id, with probability proportional to page size, and collects about ``SAMPLES_PER_SHARD`` ids per shard.
    """
    weight = F.col("size") + 512
    total_bytes = metadata.agg(F.sum(weight)).first()[0] or 0
    stride = max(
        min(max(int(total_bytes * SHARD_FRACTION), min_shard_bytes), MAX_SHARD_BYTES)
        // SAMPLES_PER_SHARD,
        1,
    )
    sampled_ids = (
        metadata.where(F.pmod(F.xxhash64("page_id"), stride) < weight)
        .select("page_id")
        .dropna()
        .distinct()
    )
    return sorted(sampled_ids.toArrow()["page_id"].to_pylist())[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]


def _find_duplicate_payloads(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, content, original`` for each page whose payload is stored in another page's record."""
    candidates = metadata.where(F.col("size") >= min_bytes)
    groups = candidates.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates = candidates.join(
        prepare_for_skew_join(groups.where(F.col("n") > 1)), "content"
    )
    revisits = duplicates.where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
    return revisits.select("page_id", "content", "original")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _iter_gzip_members(
    rows: Iterator[dict], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and its record as a gzip member. Revisit marker rows must sort just before their page."""
    for _, group in itertools.groupby(
        rows, lambda row: (row["page_id"], row["content"])
    ):
        original, copy_counter = None, itertools.count()
        for row in group:
            if row["original"]:
                original = row["original"]
            else:
                yield row["page_id"], _compress_record(
                    build_page_record(row, next(copy_counter), original, settings.date),
                    settings,
                )


def _compress_record(record: bytes, settings: ArchiveSettings) -> bytes:
    return gzip.compress(record, settings.compression_level, mtime=0)


def _write_files(
    members: Iterator[tuple[int | None, bytes]],
    uri: str,
    shard_id: int,
    settings: ArchiveSettings,
) -> Iterator[dict]:
    """Write a shard, rolling over at the file size limit, and yield each file's manifest entry once committed."""
    filesystem, archive_dir = resolve_arrow_uri(uri)
    page_id, member = next(members, (None, None))
    for file_index in itertools.count():
        if member is None:
            return
        file_name = f"pages-{shard_id:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{archive_dir}/_temporary/{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = _compress_record(
            build_warcinfo_record(file_name, settings.date), settings
        )
        entry = {"file": file_name, "records": 0, "first_page_id": page_id}
        checksum = hashlib.sha256(warcinfo)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            bytes_written = stream.write(warcinfo)
            while member and (
                not entry["records"]
                or bytes_written + len(member) <= settings.max_file_bytes
            ):
                bytes_written += stream.write(member)
                checksum.update(member)
                entry |= {"records": entry["records"] + 1, "last_page_id": page_id}
                page_id, member = next(members, (None, None))
        filesystem.move(temp_path, f"{archive_dir}/{file_name}")
        yield entry | {"bytes": bytes_written, "sha256": checksum.hexdigest()}


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    filesystem, archive_dir = resolve_arrow_uri(uri)
    record_count = 0
    with filesystem.open_input_stream(
        f"{archive_dir}/{entry['file']}", compression="gzip"
    ) as stream:
        for fields, block in parse_records(io.BufferedReader(stream, 1 << 20)):
            if fields["warc-type"] == "warcinfo":
                continue
            payload = (
                block.partition(BLANK_LINE)[2]
                if fields["warc-type"] == "response"
                else None
            )
            if payload is not None and digest(payload) != fields["warc-payload-digest"]:
                raise ValueError(
                    f"{entry['file']}: the payload of {fields['warc-record-id']} is damaged"
                )
            record_count += 1
            page_id = fields.get(PAGE_ID_FIELD.lower())
            yield {
                "file": entry["file"],
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "page_id": page_id and int(page_id),
                "url": fields["warc-target-uri"],
                "payload": payload,
                "payload_digest": fields["warc-payload-digest"].partition(":")[2],
                "refers_to_record": fields.get("warc-refers-to"),
            }
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} holds {record_count} records, but the manifest lists {entry['records']}"
        )
