"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Parquet v2 delta-encodes keys and timestamps, which is compact when they are sorted.
COMPACT_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
}


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_type(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def create(self, name: str = ".") -> None:
        """Create this directory or the named subdirectory."""
        if not self._files.mkdirs(self._child(name)):
            raise OSError(f"cannot create {self.location}/{name}")

    def create_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(f"{self.location}/{name}")
        self.create(name)
        self._files.deleteOnExit(self._child(name))

    def remove_temporary(self) -> None:
        """Delete this directory now if this application created it with :meth:`create_temporary`."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern))
        if not matches:
            return []
        # Fetch all paths as a single "{path,path}" string to avoid one JVM call per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.location}/")[1:])

    def head(self, name: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of a file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.location}")

    def state_of(self, name: str) -> tuple[int, int]:
        """Return the size and modification time of a file or subdirectory, for change detection."""
        child = self._child(name)
        size = self._files.getContentSummary(child).getLength()
        return size, self._files.getFileStatus(child).getModificationTime()
