"""Direct file operations used by the jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class Location:
    """A path or URI accessed through Hadoop, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)
        self._uri = self._root.toString().rstrip("/")

    def uri(self, rel_path: str = "") -> str:
        return f"{self._uri}/{rel_path}" if rel_path else self._uri

    def plain_path(self) -> str:
        """Return the path without its scheme and host."""
        return self._root.toUri().getPath()

    def _path(self, rel_path: str):
        return self._new_path(self.uri(rel_path))

    def is_folder(self, rel_path: str = "") -> bool:
        return self._fs.isDirectory(self._path(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """List a directory's direct, non-hidden entries. A missing directory gives no entries."""
        if not self.is_folder(rel_path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(rel_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under `directory` that match a glob `pattern`, as relative paths."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri(directory))
        statuses = self._fs.globStatus(self._new_path(f"{escaped_uri}/{pattern}")) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in statuses
        ]

    def read_text(self, rel_path: str = "") -> str | None:
        """Read a small file, or return None if it is missing. A partial file may raise EOFError."""
        path = self._path(rel_path)
        if not self._fs.exists(path):
            return None
        try:
            with closing(self._fs.open(path)) as stream:
                return bytes(stream.readAllBytes()).decode("utf-8-sig")
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                raise EOFError(
                    f"{self.uri(rel_path)} was not written to its end"
                ) from error
            raise

    def write_text(self, rel_path: str, text: str) -> None:
        with closing(self._fs.create(self._path(rel_path), True)) as stream:
            stream.write(bytearray(text.encode()))

    def make_folder(self, rel_path: str = "") -> None:
        self._fs.mkdirs(self._path(rel_path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file, creating parent directories as needed. Never overwrites the target."""
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            raise OSError(f"could not rename {self.uri(source)} to {self.uri(target)}")

    def copy_to(self, rel_path: str, target: Location, target_rel_path: str) -> None:
        """Copy one file to another location, which may be on another file system."""
        source_path = self._path(rel_path)
        target_path = target._path(target_rel_path)
        file_util = self._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            self._fs, source_path, target._fs, target_path, False, self._fs.getConf()
        )

    def write_listing(self, target: Location, rel_path: str) -> None:
        """Write a NUL-delimited manifest of the URIs of all files at or under this path.

        No files are filtered out by name. The listing stays in the JVM, as it does for Spark reads.
        """
        if not self._fs.exists(self._root):
            raise FileNotFoundError(f"there is nothing at {self._uri}")
        apache = self._jvm.org.apache
        scala = self._jvm.scala
        statuses = apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(
            self._fs, self._root
        )
        class_tag = scala.reflect.ClassTag.apply(
            apache.hadoop.fs.FileStatus._java_lang_class
        )
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses.toArray(class_tag))
        lines = scala.jdk.javaapi.CollectionConverters.asJava(
            scala.Predef.genericWrapArray(paths)
        )
        with closing(target._fs.create(target._path(rel_path))) as stream:
            apache.commons.io.IOUtils.writeLines(lines, "\0", stream, "UTF-8")

    def remove_own_folder(self, rel_path: str = "") -> None:
        """Delete a directory recursively. Only use this on directories created by this process."""
        self._fs.delete(self._path(rel_path), True)


class TemporaryFolder(Location):
    """A temporary directory under `parent`, deleted on request or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._root)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self.remove_own_folder()
        self._fs.cancelDeleteOnExit(self._root)
