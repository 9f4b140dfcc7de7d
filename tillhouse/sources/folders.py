"""File operations that Spark's readers and writers lack, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_worker_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use on a Python worker, which has no JVM."""
    # Hadoop's s3a scheme is Arrow's s3.
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


@contextmanager
def create_from_task(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file from a Python worker via a temporary file and rename, so failed or duplicate tasks are safe."""
    fs, root = resolve_worker_filesystem(folder)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, f"{root}/{name}")


class Folder:
    """A folder on the local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def create(self) -> str:
        """Create the folder if it does not exist and return its fully qualified URI."""
        self._fs.mkdirs(self._root)
        return self.uri

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._path(name))

    def entries(self, name: str = "") -> list[str]:
        """List the entry names in the folder, or in one of its subfolders, in sorted order."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; raise FileExistsError if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")


class ScratchFolder(Folder):
    """A uniquely named temporary folder. It is the only kind of folder that the library ever deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, purpose: str, hidden: bool = False
    ):
        super().__init__(
            spark, f"{parent}/{'.' * hidden}tillhouse-{purpose}-{uuid.uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._root)

    def publish(self, name: str, target: Folder, target_name: str) -> None:
        """Move or copy a completed file to the target folder, overwriting any file of the same name."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        source = self._path(name)
        destination = target._path(target_name)
        # Renaming avoids copying data, but some file systems reject it when the destination exists.
        if not self._fs.rename(source, destination):
            copy(
                self._fs,
                source,
                target._fs,
                destination,
                False,
                True,
                self._fs.getConf(),
            )

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
