"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._java = partial(getattr, spark._jvm)
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def create_temporary(self) -> Callable[[], object]:
        """Create the directory, which must not exist. It is deleted on application exit or by the returned callback."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._path)
        return partial(self._files.delete, self._path, True)

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark, or an empty list if the directory is missing.

        Names must not contain commas.
        """
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single "{path,path}" string to avoid a Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        if len(paths) == 0:
            return []
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        names = listing.replace(f"{paths[0].getParent().toString()}/", "").split(",")
        return sorted(
            name for name in names if "=" in name or not name.startswith((".", "_"))
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file, which must not already exist."""
        temp_path = self._new_path(self._path, f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"could not add {name} to {self.path}")
