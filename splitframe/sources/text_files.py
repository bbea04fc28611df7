"""Write one text file per key directly from the executors.

A partitioned write commits its directories sequentially in a single process, which takes longer
than the job itself once there are many thousands of them.
"""

import uuid
import warnings
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame

from splitframe.session import parallelism
from splitframe.sources.storage import Location


def _arrow_uri(folder: Location) -> str | None:
    """Return the Arrow URI for ``folder``, or None if Arrow cannot access its file system."""
    uri = quote(folder.qualified, safe="/:@").replace("s3a://", "s3://", 1)
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException):
        return None
    return uri


def write_text_files(
    lines: DataFrame, folder: str, file_name: Column, sort_key: Column, text: Column
) -> None:
    """Create or overwrite one file in ``folder`` per ``file_name``, with lines ordered by ``sort_key``.

    Lines are streamed to a temporary file that is renamed only when complete, so failed or duplicate
    task attempts are safe. On a file system that only Hadoop can access, this falls back to a
    partitioned write with one ``name=<file>`` directory per file.
    """
    keyed_lines = lines.select(
        file_name.alias("name"), sort_key.alias("order"), text.alias("text")
    )
    sorted_lines = (
        keyed_lines.repartition(parallelism(lines), "name")
        .sortWithinPartitions("name", "order")
        .drop("order")
    )
    uri = _arrow_uri(Location(lines.sparkSession, folder))
    if uri is None:
        warnings.warn(
            f"Arrow cannot reach {folder}, so each file is written as a folder name=<file>.",
            stacklevel=2,
        )
        sorted_lines.write.option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).partitionBy("name").text(folder)
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(root)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["text"].to_pylist())
        )
        for name, group in groupby(rows, itemgetter(0)):
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, buffer_size=2**16) as file:
                file.writelines(f"{line}\n".encode() for _, line in group)
            file_system.move(
                temp_path, f"{root}/{name.replace('%', '%25').replace('/', '%2F')}"
            )
        return iter(())

    sorted_lines.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
