"""Directory helpers for any Hadoop-compatible file system. This module never deletes anything."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A path with the file system metadata operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._at("")).toString()

    def create(self, name: str = "") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._files.isFile(self._at(""))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def claim(self, marker: str, content: str) -> None:
        """Initialise an empty directory with a marker file. Do nothing if the marker exists."""
        if not self.holds(marker):
            if any(not name.startswith(".") for name in self.find("*")):
                raise FileExistsError(f"{self.path} is not empty and has no {marker}")
            self.write_text(marker, content)

    def find(self, pattern: str) -> set[str]:
        """Return the paths that match a glob pattern, relative to the directory."""
        return set(self._relative(self._files.globStatus(self._at(pattern)), pattern))

    def modified(self, pattern: str) -> dict[str, int]:
        """Map each relative path that matches a glob to its modification time in epoch milliseconds."""
        statuses = self._files.globStatus(self._at(pattern))
        paths = enumerate(self._relative(statuses, pattern))
        return {path: statuses[index].getModificationTime() for index, path in paths}

    def _relative(self, statuses, pattern: str) -> list[str]:
        if not statuses:
            return []
        # Join the paths in the JVM so a listing takes one Py4J call instead of several per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in listing.split("\n")]

    def has_files(self) -> bool:
        """Return whether the directory contains a file at any depth."""
        return self._files.getContentSummary(self._at("")).getFileCount() > 0

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Create a small UTF-8 file atomically."""
        temp_name = f".{name}.draft"
        stream = self._files.create(self._at(temp_name))
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self.try_move(temp_name, name):
            raise OSError(f"cannot create {name} in {self.path}")

    def try_move(self, source: str, target: str) -> bool:
        """Rename a relative path. Return False if the source is missing or the target exists."""
        if self.holds(target) or not self.holds(source):
            return False
        try:
            return self._files.rename(self._at(source), self._at(target))
        except Py4JJavaError:
            if self.holds(source):
                raise
            return False


class PersistentCounter:
    """An integer stored as the name of an empty directory, so an update is one atomic rename."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name

    def get(self) -> int:
        """Return the current value, or 0 if it was never set."""
        entries = self._folder.find(f"{self._name}/*")
        return max((int(entry.rpartition("/")[2]) for entry in entries), default=0)

    def set(self, value: int) -> None:
        """Set the counter to ``value``."""
        current_path = f"{self._name}/{self.get()}"
        target_path = f"{self._name}/{value}"
        if current_path != target_path and not self._folder.try_move(
            current_path, target_path
        ):
            self._folder.create(target_path)
