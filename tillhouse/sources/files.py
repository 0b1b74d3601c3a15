"""Directory and small-file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, self._child(name).toString())

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def holds_file(self, name: str) -> bool:
        return self._fs.isFile(self._child(name))

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self, hidden_too: bool = False) -> list[str]:
        """List the directory's entry names in sorted order."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if hidden_too or not is_hidden(name))

    def modified_at(self, name: str) -> float | None:
        """Return a file's modification time in seconds (file system clock), or None if missing."""
        statuses = self._fs.globStatus(self._child(name))
        return statuses[0].getModificationTime() / 1000 if statuses else None

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a file in place. Not atomic: a crash can leave it empty."""
        self._write(self._child(name), text.encode())

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        with self.draft() as temp_path:
            self._write(self._path_class(temp_path), content)
            self.publish(temp_path, name)

    @contextmanager
    def draft(self, prefix: str = "_draft") -> Iterator[str]:
        """Yield a unique temporary path in this directory and delete it recursively on exit."""
        path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield path.toString()
        finally:
            self._fs.delete(path, True)

    def temporary_path(self, prefix: str) -> str:
        """Create an empty subdirectory that is deleted when the application exits."""
        path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()

    def publish(self, temp_path: str, name: str) -> None:
        """Commit ``temp_path`` as ``name`` with a single rename. Fails if the target exists."""
        self._rename(self._path_class(temp_path), self._child(name))

    def move(
        self, name: str, target_dir: "Folder", new_name: str | None = None
    ) -> None:
        """Move an entry to another existing directory. Fails if the target entry exists."""
        self._rename(self._child(name), target_dir._child(new_name or name))

    def copy(self, name: str, target_dir: "Folder", new_name: str) -> None:
        """Copy a file and publish the copy atomically."""
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        with target_dir.draft() as temp_path:
            target = self._path_class(temp_path)
            copy(
                self._fs,
                self._child(name),
                target_dir._fs,
                target,
                False,
                self._fs.getConf(),
            )
            target_dir.publish(temp_path, new_name)

    def touch(self, name: str) -> None:
        """Create an empty marker file, or rewrite it to update its modification time."""
        self.write_text(name, "")

    @contextmanager
    def temporary_marker(self) -> Iterator[str]:
        """Create an empty marker file, yield its unique name, and delete it on exit."""
        name = uuid.uuid4().hex
        self.touch(name)
        try:
            yield name
        finally:
            self._fs.delete(self._child(name), False)

    def _child(self, name: str):
        return self._path_class(self._path, f"./{name}")

    def _write(self, path, content: bytes) -> None:
        stream = self._fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, source, target) -> None:
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
