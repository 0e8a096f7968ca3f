"""File operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

import re
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def normalize_path(path: str) -> str:
    """Remove repeated slashes, ``.`` segments and any trailing slash from a path or URI."""
    scheme, rest = re.fullmatch(r"(\w[\w+.-]*://)?(.*)", str(path), re.DOTALL).groups(
        ""
    )
    return scheme + re.sub(r"/(\.?/)+", "/", f"{rest}/")[:-1]


class Folder:
    """A directory identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._location = self._hadoop.Path(self.path)
        self._system = self._location.getFileSystem(self._settings)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the directory itself if ``name`` is omitted."""
        return self._system.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._system.getFileStatus(self._child(name)).getLen()

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            )

    def make_folder(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._child(name))

    def make_file(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._system.create(self._child(name), False)) as stream:
            stream.write(content)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def move_in(self, source_path: str, name: str) -> None:
        """Move the file at ``source_path`` into this directory as ``name``, overwriting any existing file."""
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        # The option must be passed in a Java array; slicing the enum's values() produces one.
        options = self._hadoop.Options.Rename.values()
        overwrite_index = self._hadoop.Options.Rename.OVERWRITE.ordinal()
        context.rename(
            self._hadoop.Path(source_path),
            self._child(name),
            options[overwrite_index : overwrite_index + 1],
        )

    def _child(self, name: str) -> JavaObject:
        return self._hadoop.Path(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A temporary directory with a unique name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *error) -> None:
        self.remove()
