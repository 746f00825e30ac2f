"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can write to.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location outside this session."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)

    def create(self) -> None:
        """Create the directory; fails if it exists."""
        self.require_absent()
        self._fs.mkdirs(self._root)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob pattern; empty if the directory is missing."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory; fails if the destination exists."""
        if self.contains(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a directory. Use only on one the caller created in this run."""
        self._fs.delete(self._child(name), True)

    def complete_once(self, name: str, write: Callable[[str], object]) -> None:
        """Call ``write`` with the path of subdirectory ``name``, unless it has a success marker.

        Partial output from an interrupted run is renamed to ``_unfinished-...`` for inspection.
        """
        if self.contains(f"{name}/{SUCCESS_MARKER}"):
            return
        if self.contains(name):
            self.rename(name, f"_unfinished-{name}-{uuid.uuid4().hex}")
        write(f"{self.path}/{name}")

    def concatenate(self, parts: Sequence[str], name: str) -> None:
        """Concatenate files the caller just wrote into a new file, in order, and delete them.

        HDFS does this natively by relinking blocks. Other file systems use a raw byte copy.
        """
        target = self._child(name)
        sources = [self._child(part) for part in parts]
        non_empty = [
            source for source in sources if self._fs.getFileStatus(source).getLen()
        ]
        if non_empty and self._fs.hasPathCapability(
            target, "fs.capability.paths.concat"
        ):
            self.write_text(name, "")
            self._fs.concat(target, self._path_array(non_empty))
        else:
            io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
            with closing(self._fs.create(target, False)) as output:
                for source in non_empty:
                    with closing(self._fs.open(source)) as stream:
                        io_utils.copyBytes(stream, output, _COPY_BUFFER_BYTES)
        for source in sources:
            self._fs.delete(source, False)

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _path_array(self, paths):
        array = self._jvm.java.lang.reflect.Array.newInstance(
            self._root.getClass(), len(paths)
        )
        for index, path in enumerate(paths):
            array[index] = path
        return array
