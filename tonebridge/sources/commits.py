"""A commit log for publishing multi-file writes atomically."""

from __future__ import annotations

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from tonebridge.sources.files import exists, read_json, rename, write_json


class CommitLog:
    """A directory of small JSON commits, numbered consecutively from 0. Each commit is atomic and immutable.

    A writer first stages its data in a location invisible to readers, then commits metadata that points to it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def count(self) -> int:
        """Return the number of commits, which is also the next commit id, without listing the directory."""

        def is_unused(commit_id: int) -> bool:
            return not exists(self._spark, self._path(commit_id))

        upper_bound = 1
        while not is_unused(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_unused
        )

    def read(self, commit_id: int) -> dict:
        return read_json(self._spark, self._path(commit_id))

    def latest(self) -> dict | None:
        """Return the latest commit's metadata, or None if the log is empty."""
        count = self.count()
        return self.read(count - 1) if count else None

    def commit(self, commit_id: int, metadata: dict) -> None:
        """Append the next commit. Raises ``OSError`` if a concurrent writer has already used ``commit_id``."""
        temp_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        write_json(self._spark, temp_path, metadata)
        rename(self._spark, temp_path, self._path(commit_id))

    def _path(self, commit_id: int) -> str:
        return f"{self._folder}/{commit_id:010d}.json"
