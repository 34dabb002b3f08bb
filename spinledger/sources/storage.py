"""Path operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path to a file or directory."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Location:
        """Return the fully qualified location, which every reader resolves the same way."""
        return Location(self.spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as one string, since a Py4J call per entry would be slow.
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        basenames = (path.rsplit("/", 1)[1] for path in listing.splitlines())
        return sorted(name for name in basenames if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def age(self) -> timedelta:
        """Return the time since the file, or the directory's listing, was last modified."""
        mtime_ms = self._files.getFileStatus(self._path).getModificationTime()
        return timedelta(seconds=time.time() - mtime_ms / 1000)

    def rename_to(self, target: Location) -> None:
        """Rename the file or directory to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def stamp(self, mtime_ms: int) -> None:
        """Set the modification time, which the streaming file source uses to order its input."""
        self._files.setTimes(self._path, mtime_ms, -1)

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write a small text file. Fails if it already exists, unless `overwrite` is set."""
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically replace the contents of a small metadata file."""
        temp_file = Location(self.spark, f"{self.path}.next")
        temp_file.write_text(text, overwrite=True)
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(temp_file._path, self._path, options)
