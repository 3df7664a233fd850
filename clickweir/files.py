"""Path utilities for any file system that Spark supports.

Used only for marker files and directory names; row data is always read and written by Spark.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object stores that support this Hadoop option can create an object only if it does not exist.
_CONDITIONAL_PUT = "fs.option.create.conditional.overwrite"


class Location:
    """A file or directory on HDFS, an object store or a local file system."""

    def __init__(self, spark: SparkSession, path: str, near: Location | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._near = near

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", near=self)

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0], near=self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._near:
            return self._near._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def child_names(self) -> list[str]:
        children = self._file_system.listStatus(self._hadoop_path)
        return [child.getPath().getName() for child in children]

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write.

        With concurrent writers, exactly one succeeds and the others raise FileExistsError.
        """
        fs = self._file_system
        if fs.hasPathCapability(self._hadoop_path, _CONDITIONAL_PUT):
            try:
                builder = fs.createFile(self._hadoop_path).must(_CONDITIONAL_PUT, True)
                _write_and_close(builder.build(), content)
            except Py4JJavaError as exc:
                if self.exists():
                    raise FileExistsError(self.path) from exc
                raise
            return
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        _write_and_close(fs.create(temp_file._hadoop_path, False), content)
        try:
            if fs.getUri().getScheme() == "file":
                # A local rename would overwrite an existing target, whereas a hard link fails.
                os.link(
                    *(
                        file.qualified().removeprefix("file:")
                        for file in (temp_file, self)
                    )
                )
            else:
                temp_file.move_to(self)
        finally:
            fs.delete(temp_file._hadoop_path, False)

    def move_to(self, target: Location) -> None:
        """Rename to `target` without overwriting. The target's parent directory must exist."""
        if not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            return
        if target.exists():
            raise FileExistsError(target.path)
        raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A directory with a generated unique name. The only `Location` that supports deletion."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", near=parent)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the directory, or only `child` if given."""
        self._file_system.delete((self / child if child else self)._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)


def _write_and_close(stream, content: bytes) -> None:
    try:
        stream.write(content)
    finally:
        stream.close()
