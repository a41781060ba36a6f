"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._here = self._hadoop_path(self.path)
        self._system = self._here.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> "Folder":
        """Create the directory, which must not already exist. ``discard`` only deletes directories created this way."""
        if self._system.exists(self._here):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._here)
        self._made_here = True
        return self

    def discard(self, *, at_exit: bool = False) -> None:
        """Delete a directory created by this instance, either immediately or on application exit."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        if at_exit:
            self._system.deleteOnExit(self._here)
        else:
            self._system.delete(self._here, True)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._here):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._here)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._here).getLength()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_path = self._hadoop_path(self._here, name)
        if not self._system.exists(file_path):
            return None
        stream = self._system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(self._here, f"{name}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._hadoop_path(self._here, name)):
            raise OSError(f"cannot publish {self.path}/{name}")
