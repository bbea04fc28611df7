"""Read the files under a path, whole or line by line, and file collections packed into a Parquet table."""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.sources.storage import Location

_SCHEME_AND_HOST = r"^[^/]+:(//[^/]*)?"
# Prepended to each path component when copying a hidden file, so that Spark reads the copy.
_VISIBLE_PREFIX = "v"

# Maps a file's URL to its name relative to the requested folder.
_NameResolver = Callable[[Column], Column]
# Decides from a file's relative name and size whether to read it. Excluded files are never opened.
FilePredicate = Callable[[Column, Column], Column]


def every_file(_name: Column, _size: Column) -> Column:
    """Match every file when used as a ``FilePredicate``."""
    return lit(True)


def relative_name(root: Location, url: Column) -> Column:
    """Convert the URL of a file under a folder to its name relative to that folder."""
    folder = root.qualified if root.is_folder() else root.qualified.rpartition("/")[0]
    path = url_decode(
        replace(regexp_replace(url, _SCHEME_AND_HOST, ""), lit("+"), lit("%2B"))
    )
    return substr(path, lit(len(re.sub(_SCHEME_AND_HOST, "", folder)) + 2))


def _scan_all(
    location: Location, scan: Callable[[str, _NameResolver], DataFrame]
) -> DataFrame:
    """Scan every file under a location, including hidden files.

    Spark skips names that start with ``_`` or ``.``, so those few files are read from temporary copies.
    """
    scans = [scan(location.path, lambda url: relative_name(location, url))]
    if hidden_files := location.hidden_files():
        staging_dir = Location(
            location.spark, new_scratch_path(location.spark, "hidden-files")
        )
        for name in hidden_files:
            (location / name).copy_to(
                staging_dir
                / "/".join(_VISIBLE_PREFIX + part for part in name.split("/"))
            )
        prefix_pattern = f"(^|/){_VISIBLE_PREFIX}"
        scans.append(
            scan(
                staging_dir.path,
                lambda url: regexp_replace(
                    relative_name(staging_dir, url), prefix_pattern, "$1"
                ),
            )
        )
    return reduce(DataFrame.union, scans)


def _name_and_size(resolve_name: _NameResolver) -> tuple[Column, Column]:
    return resolve_name(col("_metadata.file_path")), col("_metadata.file_size")


def read_files(
    location: Location, file_filter: FilePredicate | None = None
) -> DataFrame:
    """Return the relative ``name`` and the ``content`` of every matching file under a location."""
    spark = location.spark
    should_read = file_filter or every_file

    def scan(path: str, resolve_name: _NameResolver) -> DataFrame:
        files, (name, size) = spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        ), _name_and_size(resolve_name)
        # The scan skips zero-byte files. Recover them from Spark's file listing, converted to a DataFrame in the JVM.
        urls = Column(
            spark._jvm.org.apache.spark.sql.functions.lit(files._jdf.inputFiles())
        )
        listing = spark.range(1, numPartitions=1).select(explode(urls).alias("url"))
        names = listing.select(resolve_name(col("url")).alias("name")).filter(
            should_read(col("name"), lit(0))
        )
        empty_files = names.join(
            files.select(name.alias("name")), "name", "left_anti"
        ).select("name", lit(b""))
        return (
            files.filter(should_read(name, size))
            .select(name.alias("name"), "content")
            .union(empty_files)
        )

    return _scan_all(location, scan)


def read_text_chunks(
    location: Location, file_filter: FilePredicate | None = None, delimiter: str = "\n"
) -> DataFrame:
    """Read matching files as delimited ``text`` chunks, with the file ``size``. Large files span multiple splits.

    Chunk order is defined by ``file``, ``block`` (the offset of the input split) and ``row_no``.
    """

    def scan(path: str, resolve_name: _NameResolver) -> DataFrame:
        chunks = location.spark.read.text(
            path, lineSep=delimiter, recursiveFileLookup=True
        )
        name, size = _name_and_size(resolve_name)
        return chunks.filter(
            file_filter(name, size) if file_filter else lit(True)
        ).select(
            name.alias("file"),
            size.alias("size"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row_no"),
            col("value").alias("text"),
        )

    return _scan_all(location, scan)


def read_collection(
    spark: SparkSession,
    path: str,
    key_col: str,
    name_col: str,
    content_col: str,
    packed: bool,
) -> DataFrame:
    """Return one row per file, with columns named by ``key_col``, ``name_col`` and ``content_col``.

    A ``packed`` collection is a Parquet table with those columns. Files in a folder are keyed by name.
    """
    location = Location(spark, path).require()
    if not packed:
        return (
            read_files(location)
            .select("name", "name", "content")
            .toDF(key_col, name_col, content_col)
        )

    # Parsing costs far more than scanning, so repartition tables that are too small to use every core.
    files = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, key_col)
        if location.size() < parallelism * 128 * 2**20
        else files
    )
