"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can access.
None of them moves table data through Python.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# Persistent folders created by this application. `remove_own` never deletes anything outside them.
_own_folders: set[PurePosixPath] = set()


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop_class("Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._storage.exists(self._path(path))

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._storage.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, as reported by Spark's file sources."""
        return self._storage.makeQualified(self._path(path)).toString().rstrip("/")

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the folder does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._storage.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def folders_at(self, folder: str, depth: int) -> list[str]:
        """List the relative paths of the `name=value` partition folders `depth` levels down."""
        if not depth:
            return [""]
        return [
            f"{name}/{subpath}".rstrip("/")
            for name in self.names(folder)
            if "=" in name
            for subpath in self.folders_at(f"{folder}/{name}", depth - 1)
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._storage.open(self._path(path))
        try:
            return self._gateway.jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._storage.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy(self, source: str, target: str) -> None:
        """Copy a small file."""
        copy_args = self._storage, self._path(source), self._storage, self._path(target)
        self._hadoop_class("FileUtil").copy(*copy_args, False, self._settings)

    def rename(self, source: str, target: str, *, replace: bool = False) -> None:
        """Rename a path atomically, failing if the target exists unless `replace` is set."""
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        self._storage.mkdirs(self._path(target).getParent())
        context_class = self._hadoop_class("FileContext")
        context = context_class.getFileContext(self._storage.getUri(), self._settings)
        context.rename(self._path(source), self._path(target), options)

    def make_own_folder(self, folder: str) -> str:
        """Create a folder that `remove_own` may delete later, failing if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._storage.mkdirs(self._path(folder))
        _own_folders.add(PurePosixPath(self.full_path(folder)))
        return folder

    def remove_own(self, folder: str) -> bool:
        """Delete a folder if this application owns it or an ancestor; return True if deleted."""
        path = PurePosixPath(self.full_path(folder))
        is_owned = not _own_folders.isdisjoint([path, *path.parents])
        return is_owned and self._storage.delete(self._path(folder), True)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in `parent` that is deleted on application exit."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._storage.mkdirs(self._path(folder))
        self._storage.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named folder in `parent` and delete it when the `with` block exits."""
        folder = self.make_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._storage.delete(self._path(folder), True)
            self._storage.cancelDeleteOnExit(self._path(folder))

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")
