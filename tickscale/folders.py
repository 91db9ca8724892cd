"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class Folder:
    """A file system path accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file at this path, failing if the path already exists."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def child_names(self) -> list[str]:
        """Return the file and subdirectory names, or an empty list if this path does not exist."""
        children = self._files.listStatus(self._location) if self.exists() else ()
        return [child.getPath().getName() for child in children]

    def numbered_children(self, partition_col: str) -> list[int]:
        """Return the integer values of the `partition_col=n` subdirectories in ascending order."""
        parts = (name.partition("=") for name in self.child_names())
        return sorted(int(value) for name, _, value in parts if name == partition_col)

    def last_batch(self) -> int:
        """Return the latest batch ID in a streaming query's log directory, or -1 if it has none."""
        batch_ids = (name.removesuffix(".compact") for name in self.child_names())
        return max(
            (int(batch_id) for batch_id in batch_ids if batch_id.isdigit()), default=-1
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories the caller created."""
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._files.delete(self._location, True)
