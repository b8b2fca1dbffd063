"""Write a table of file contents to a landing directory as individual files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.sources.files import make_directory, qualified_uri, resolve_arrow_uri

# Hadoop's suffix for files that are still being written. File listings skip them.
IN_PROGRESS_SUFFIX = "._COPYING_"


def write_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each row's raw ``content`` to ``output_dir/<file_name>`` and return the number of files written.

    File names may include subdirectories. Executors write each file under a temporary name and rename it once
    complete, so a stream can safely watch the directory. Task retries are idempotent: they write the same bytes to
    the same paths.
    """
    make_directory(files_df.sparkSession, output_dir)
    uri = qualified_uri(files_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if {"", ".", ".."} & set(name.split("/")):
                    raise ValueError(f"not a plain file name: {name!r}")
                path = f"{root}/{name}"
                if "/" in name:
                    fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(
                    path + IN_PROGRESS_SUFFIX, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                fs.move(path + IN_PROGRESS_SUFFIX, path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    counts_df = files_df.select("file_name", "content").mapInArrow(
        write_partition, "n_files bigint"
    )
    return counts_df.agg(F.sum("n_files")).first()[0] or 0
