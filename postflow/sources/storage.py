"""File system operations that Spark's readers and writers do not provide."""

import time

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or ``[]`` for a missing directory."""
        if not self._system.exists(self._location):
            return []
        # Concatenate the paths in the JVM to fetch the whole listing in a single Py4J call.
        jvm = self._spark._jvm
        statuses = self._system.listStatus(self._location)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = [path.rpartition("/")[2] for path in listing.split("\0") if path]
        return sorted(name for name in names if name.startswith(prefix))

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._location).getLength()

    def local_path(self) -> str | None:
        """Return the local file system path, or ``None`` for any other file system."""
        uri = self._system.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def date_in_order(self, names: list[str]) -> None:
        """Set increasing modification times on the given entries, in the order of ``names``."""
        for mtime_ms, name in enumerate(names, start=time.time_ns() // 1_000_000):
            self._system.setTimes(self.child(name)._location, mtime_ms, -1)

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename the directory to ``target``, which must not already exist."""
        if self._system.exists(target._location):
            raise FileExistsError(target.path)
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not publish {self.path} as {target.path}")
