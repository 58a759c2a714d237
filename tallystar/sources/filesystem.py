"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def with_suffix(self, suffix: str) -> "Location":
        """Return a sibling location with ``suffix`` appended to the name."""
        return Location(self.spark, self.path.rstrip("/") + suffix)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of this folder's contents."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def count_matching(self, pattern: str) -> int:
        """Count the entries in this folder whose names match a glob pattern."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._system.listStatus(self._hadoop_path, glob_filter))

    def children(self) -> list["Location"]:
        """List this folder's entries sorted by name, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._hadoop_path)
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def merge_into(self, target: "Location") -> None:
        """Move all files under this folder into ``target`` in one call, preserving relative paths.

        Uses the task commit of Hadoop's ``FileOutputCommitter``. If interrupted, a retry moves the
        remaining files.
        """
        hadoop = self.spark._jvm.org.apache.hadoop
        conf = hadoop.conf.Configuration(self.spark._jsc.hadoopConfiguration())
        conf.setInt("mapreduce.fileoutputcommitter.algorithm.version", 2)
        mapreduce = hadoop.mapreduce
        task_context = mapreduce.task.TaskAttemptContextImpl(
            conf, mapreduce.TaskAttemptID()
        )
        committer = mapreduce.lib.output.FileOutputCommitter(
            target._hadoop_path, task_context
        )
        committer.commitTask(task_context, self._hadoop_path)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        stream = self._system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder:
    """A new folder with a random name. These are the only paths that the library ever removes."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.make_folder()

    def remove(self) -> None:
        self.location._system.delete(self.location._hadoop_path, True)
        self.location._system.cancelDeleteOnExit(self.location._hadoop_path)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self.location._system.deleteOnExit(self.location._hadoop_path)
