"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from splitframe.errors import InputError

# Metadata directory of a stored table. Spark's readers ignore it.
LEDGER_NAME = "_ledger"
# Marker and metadata files that writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    rf"_SUCCESS|_temporary|_spark_metadata|_(common_)?metadata|{LEDGER_NAME}|\..*\.crc"
)


@dataclass(frozen=True)
class Location:
    """A file or directory path, which need not exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def with_suffix(self, suffix: str) -> "Location":
        """Return the sibling path formed by appending ``suffix`` to this path's name."""
        return Location(self.spark, self.path.rstrip("/") + suffix)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def pattern(self) -> str:
        """An escaped glob pattern that matches only this path."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path.rstrip("/"))

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return len(Location(self.spark, f"{self.pattern}/{pattern}")._matches()) > 0

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def require(self) -> "Location":
        """Return this location, or raise ``InputError`` if it does not exist."""
        if not self.exists():
            raise InputError(f"Nothing found at {self.path}.")
        return self

    def require_replaceable(self, replacement_df: DataFrame) -> None:
        """Raise ``InputError`` if the existing data is not Spark output or is an input of ``replacement_df``."""
        data_file = self.any_data_file()
        if data_file is None:
            return
        *parent_dirs, file_name = (
            data_file.path.removeprefix(self.path.rstrip("/")).lstrip("/").split("/")
        )
        if not (
            file_name.startswith("part-")
            and all("=" in directory for directory in parent_dirs)
        ):
            raise InputError(
                f"{self.path} holds something other than an earlier output; choose another path."
            )
        if any(url.endswith(f"/{file_name}") for url in replacement_df.inputFiles()):
            raise InputError(
                f"{self.path} is an input of this job, so it cannot also be its output."
            )

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether Spark has finished writing a table here, based on the ``_SUCCESS`` marker."""
        return (self / "_SUCCESS").exists()

    def size(self) -> int:
        """Return the total size in bytes of all files at this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list["Location"]:
        """List a small directory's entries, sorted by name. Return an empty list if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.is_folder() else []
        )
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def data_files(self) -> Iterator[str]:
        """Lazily yield the relative paths of the files Spark would read under this directory."""
        entries = self._file_system.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if (name := entry.getPath().getName()).startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from (
                    f"{name}/{subpath}" for subpath in (self / name).data_files()
                )
            else:
                yield name

    def any_data_file(self) -> "Location | None":
        """Return one file Spark would read here, or None, without listing the remaining files."""
        if not self.is_folder():
            return self if self.exists() else None
        return next((self / name for name in self.data_files()), None)

    def hidden_files(self) -> list[str]:
        """List relative file paths with a component starting with ``_`` or ``.``, excluding known metadata files."""
        root, hidden_paths = self.qualified, set()
        level_glob = Location(self.spark, Location(self.spark, root).pattern)
        while self.is_folder() and len((level_glob / "*")._matches()):
            pending = [
                Location(self.spark, entry.getPath().toString())
                for entry in (level_glob / "[_.]*")._matches()
            ]
            while pending:
                relative_path = (location := pending.pop()).path.removeprefix(
                    f"{root}/"
                )
                if not any(
                    map(_METADATA_FILE_PATTERN.fullmatch, relative_path.split("/"))
                ):
                    pending += location.children()
                    hidden_paths |= set() if location.is_folder() else {relative_path}
            level_glob /= "*"
        return sorted(hidden_paths)

    def copy_to(self, target: "Location") -> None:
        copy_args = (
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, self.spark._jsc.hadoopConfiguration()
        )

    def rename_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, creating its parent directories first."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        self.rename_to(target)

    def spare_neighbour(self) -> "Location":
        """Return a unique backup path, ``<path>.replaced-<id>``. Backups are kept until their owner deletes them."""
        return self.with_suffix(f".replaced-{uuid.uuid4().hex[:12]}")

    def set_aside(self) -> None:
        """Move any existing file or directory to a backup path from ``spare_neighbour``."""
        if self.exists():
            self.rename_to(self.spare_neighbour())

    def claim(self, text: str) -> bool:
        """Write ``text`` if this small file is missing or empty, and return whether its content now equals ``text``."""
        if not (existing_text := self.read_text()):
            self.write_text(text)
        return existing_text in (None, "", text)

    def read_text(self) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def _matches(self):
        return self._file_system.globStatus(self._hadoop_path) or []

    @property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
