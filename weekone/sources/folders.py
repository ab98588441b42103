"""File system operations that Spark's readers and writers do not provide."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._spark, self._jvm = spark, spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(self.location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._adopted: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, as required by readers outside Spark."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def entries(self) -> list[str]:
        """Return the sorted entry names, excluding hidden ones that Spark's readers ignore."""
        if not self._files.exists(self._root):
            return []
        names = self._names(self._files.listStatus(self._root), depth=1)
        return [name for name in names if not name.startswith(("_", "."))]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.location)
        statuses = self._files.globStatus(self._path_class(f"{escaped_root}/{pattern}"))
        return self._names(statuses, pattern.count("/") + 1) if statuses else []

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file and its parent directories; fail if the file exists."""
        with closing(self._files.create(self._path(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def adopt(self, source: str, name: str) -> None:
        """Atomically move the directory ``source`` into this one as the new entry ``name``."""
        self._files.mkdirs(self._root)
        if self.has(name):
            raise FileExistsError(self / name)
        if not self._files.rename(self._path_class(source), self._path(name)):
            raise OSError(f"cannot rename {source} to {self / name}")
        # If a concurrent writer created the target first, the rename nested the source inside it.
        nested_path = f"{name}/{posixpath.basename(source)}"
        if self.has(nested_path):
            self._files.rename(self._path(nested_path), self._path_class(source))
            raise FileExistsError(self / name)
        self._adopted.add(name)

    def discard(self, name: str) -> bool:
        """Delete an entry only if this instance moved it here; return whether it was deleted."""
        if name not in self._adopted:
            return False
        self._adopted.remove(name)
        return self._files.delete(self._path(name), True)

    def archive(self, name: str) -> None:
        """Move a subdirectory to :meth:`archive_folder`, hiding it from all readers."""
        self.archive_folder().adopt(
            self / name, f"{name.replace('/', '-')}-{uuid4().hex[:8]}"
        )

    def archive_folder(self) -> "Folder":
        """Return the sibling directory ``_<name>-archive``."""
        root = self._files.makeQualified(self._root)
        archive_path = self._path_class(root.getParent(), f"_{root.getName()}-archive")
        return Folder(self._spark, archive_path.toString())

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging subdirectory that Spark's readers ignore, and delete it on exit."""
        name = f"_staging-{uuid4().hex}"
        self._files.mkdirs(self._path(name))
        try:
            yield self / name
        finally:
            self._files.delete(self._path(name), True)

    def _names(self, statuses, depth: int) -> list[str]:
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch one joined string to avoid a JVM round trip per path; there can be thousands.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.splitlines()
        )

    def _path(self, name: str):
        return self._path_class(self / name)
