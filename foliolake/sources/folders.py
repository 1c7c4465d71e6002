"""Folder utilities that use the Spark session's file systems and credentials."""

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def get_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return an Arrow file system and path for use on executors. Raises if Arrow does not support the URI."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


class Folder:
    """A folder on any file system that Spark can read. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def __truediv__(self, name: str) -> "Folder":
        """Return the child folder or file with the given name."""
        child = Folder.__new__(Folder)
        child._jvm, child._files = self._jvm, self._files
        child._location, child.uri = (
            self._location.suffix(f"/{name}"),
            f"{self.uri}/{name}",
        )
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string, '{<uri>/a,<uri>/b}', because each JVM call is slow.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{self.uri}/")[1:])

    def make(self) -> None:
        """Create the folder if it is missing."""
        self._files.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._location.suffix(f"/{name}"), False).close()

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not exist. Succeeds if another process already moved it."""
        self._files.mkdirs(target._location.getParent())
        moved = (
            not target.exists()
            and self.exists()
            and self._files.rename(self._location, target._location)
        )
        if not moved and self.exists():
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for folders created by the current job."""
        self._files.delete(self._location, True)


class TemporaryFolder(Folder):
    """A new, randomly named folder inside ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/foliolake-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately, unless it has been moved."""
        self._files.cancelDeleteOnExit(self._location)
        self.remove()

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *problem: object) -> None:
        self.discard()
