"""A bucketed Parquet table that supports upserts at scale without full rewrites or an external table format.

Rows are hashed into buckets by key. Upserts are copy-on-write: they rewrite the buckets that contain changed rows,
then commit a manifest that points to the current copy of every bucket::

    manifests/                 one commit per version
    data/<name>/bucket=N/      the buckets written by one upsert

Files are immutable, so readers see consistent snapshots and an interrupted write leaves the table unchanged.
Diffing two versions reads only the buckets whose manifest entries differ.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.plans.sizing import broadcast_if_small
from tonebridge.plans.workspace import materialize
from tonebridge.sources.commits import CommitLog

MIN_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


class BucketedTable:
    """A versioned table at ``path`` whose rows are uniquely identified by the ``key`` columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._manifests = CommitLog(spark, f"{path}/manifests")

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if the table has no commits."""
        return self._manifests.count() - 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version (default: latest). The result is empty if the table has no commits."""
        return self._read(
            self._manifest(self.latest_version() if version is None else version)[
                "buckets"
            ].values()
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a key in ``keys_df``, reading only the buckets for those keys."""
        return self._lookup(self._manifest(self.latest_version()), keys_df)

    def changes(self, start_version: int, end_version: int | None = None) -> DataFrame:
        """Return the rows that differ between two versions, with a ``change`` column: inserted, updated or deleted.

        Deleted rows carry their values from ``start_version``, and all others from ``end_version`` (default: latest).
        Only net changes are reported, so anything reverted in between is omitted. Version -1 is the empty table.
        """
        versions = start_version, (
            self.latest_version() if end_version is None else end_version
        )
        old_buckets, new_buckets = (
            self._manifest(version)["buckets"] for version in versions
        )
        before_df = self._read(
            entry
            for bucket, entry in old_buckets.items()
            if entry != new_buckets.get(bucket)
        )
        after_df = self._read(
            entry
            for bucket, entry in new_buckets.items()
            if entry != old_buckets.get(bucket)
        )
        return self._differences(before_df, after_df)

    def upsert(
        self, source_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Replace the rows matching the source keys with ``merge(matched_df, source_df)``.

        Unchanged buckets keep their files, so reloading a dataset with a few corrections rewrites only the affected
        buckets. Whenever the average bucket size exceeds ``ROWS_PER_BUCKET``, the bucket count doubles and all buckets
        are rewritten; the amortized cost is no more than writing the table twice. If two writers run concurrently,
        the second to commit fails.

        Returns the number of buckets written.
        """
        version = self.latest_version()
        source_df = materialize(source_df)
        manifest = self._manifest(version)
        old_buckets, n_buckets = manifest["buckets"], manifest["n_buckets"]
        matched_df = materialize(self._lookup(manifest, source_df))
        diff_df = materialize(
            self._differences(matched_df, merge(matched_df, source_df))
        )
        change = F.col("change")
        row_delta = F.count_if(change == INSERTED) - F.count_if(change == DELETED)
        deltas = {
            str(bucket): n
            for bucket, n in diff_df.groupBy(self._bucket(n_buckets))
            .agg(row_delta)
            .collect()
        }
        while (
            sum(deltas.values()) + sum(entry["rows"] for entry in old_buckets.values())
            > n_buckets * ROWS_PER_BUCKET
        ):
            n_buckets *= 2
        unchanged_buckets = (
            old_buckets.keys() - deltas.keys()
            if n_buckets == manifest["n_buckets"]
            else set()
        )

        written_buckets = {}
        if deltas or unchanged_buckets != old_buckets.keys():
            affected_df = self._read(
                old_buckets[bucket] for bucket in old_buckets.keys() - unchanged_buckets
            )
            unchanged_df = self._join_keys(
                affected_df, diff_df.select(*self._key), "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                diff_df.filter(change != DELETED).drop("change")
            )
            written_buckets = self._write(
                merged_df, n_buckets, f"data/{version + 1}-{uuid.uuid4().hex}"
            )
        new_buckets = {
            bucket: old_buckets[bucket] for bucket in unchanged_buckets
        } | written_buckets
        self._manifests.commit(
            version + 1, {"n_buckets": n_buckets, "buckets": new_buckets}
        )
        return len(written_buckets)

    def delete(self, keys_df: DataFrame) -> int:
        """Commit a new version without the rows matching ``keys_df``, and return the number of buckets written."""
        return self.upsert(keys_df, lambda matched_df, _: matched_df.limit(0))

    def restore(self, version: int) -> None:
        """Restore an earlier version by committing it as a new one. Only a manifest is written."""
        self._manifests.commit(self.latest_version() + 1, self._manifest(version))

    def _manifest(self, version: int) -> dict:
        if version == -1:
            return {"n_buckets": MIN_BUCKETS, "buckets": {}}
        if (manifest := self._manifests.read(version)) is None:
            raise ValueError(f"{self._path} has no version {version}")
        return manifest

    def _lookup(self, manifest: dict, keys_df: DataFrame) -> DataFrame:
        # Hashes depend on the data type, so cast the keys to the table's types to get the right buckets.
        keys_df = materialize(
            keys_df.to(self._read([]).select(*self._key).schema).distinct()
        )
        target_buckets = self._sizes(
            keys_df.select(self._bucket(manifest["n_buckets"]))
        )
        candidates_df = self._read(
            entry
            for bucket, entry in manifest["buckets"].items()
            if bucket in target_buckets
        )
        return self._join_keys(candidates_df, keys_df, "left_semi")

    def _join_keys(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*self._key)
        return df.join(
            broadcast_if_small(keys_df).select(join_key.alias("_key")),
            join_key == F.col("_key"),
            how,
        )

    def _differences(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        join_key = F.struct(*self._key).alias("key")
        row_struct = F.struct(*before_df.columns)
        joined_df = before_df.select(join_key, row_struct.alias("old")).join(
            after_df.to(before_df.schema).select(join_key, row_struct.alias("new")),
            "key",
            "full",
        )
        change = (
            F.when(F.isnull("old"), INSERTED)
            .when(F.isnull("new"), DELETED)
            .otherwise(UPDATED)
            .alias("change")
        )
        diff_df = joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
        return diff_df.select(F.coalesce("new", "old").alias("row"), change).select(
            "row.*", "change"
        )

    def _write(self, df: DataFrame, n_buckets: int, subdir: str) -> dict[str, dict]:
        df = df.select("*", self._bucket(n_buckets))
        df.repartition("bucket").write.partitionBy("bucket").parquet(
            f"{self._path}/{subdir}"
        )
        row_counts = self._sizes(
            self._spark.read.schema(df.schema).parquet(f"{self._path}/{subdir}")
        )
        return {
            bucket: {"folder": f"{subdir}/bucket={bucket}", "rows": count}
            for bucket, count in row_counts.items()
        }

    def _read(self, entries: Iterable[dict]) -> DataFrame:
        if not (
            paths := sorted(f"{self._path}/{entry['folder']}" for entry in entries)
        ):
            return dataframe_from_rows(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._key), n_buckets).alias("bucket")

    @staticmethod
    def _sizes(df: DataFrame) -> dict[str, int]:
        return {
            str(bucket): count
            for bucket, count in df.groupBy("bucket").count().collect()
        }
