"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark reports for input files."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def data_files(self) -> dict[str, int]:
        """Map each data file's name to its size in bytes, skipping the hidden files that Spark ignores."""
        entries = {
            entry.getPath().getName(): entry
            for entry in self._system.listStatus(self._path)
        }
        return {
            name: entry.getLen()
            for name, entry in entries.items()
            if not name.startswith(("_", "."))
        }

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file in the directory."""
        return list(self.data_files().values())

    def pin(self, setting: str, value: object) -> None:
        """Persist a setting that the directory's data depends on, or raise if a different value is already stored."""
        setting_file = self / f"_{setting}"
        if not setting_file.exists():
            setting_file.create_text(str(value))
        elif setting_file.read_text() != str(value):
            raise ValueError(
                f"{self.path} was made with {setting} {setting_file.read_text()} and cannot go on with {value}"
            )

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self.path}.partial")
        stream = self._system.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file to ``target``."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


class OwnedDirectory(Location):
    """A uniquely named directory that contains only its creator's files, so the creator can safely delete it."""

    def __init__(self, parent: Location, prefix: str = ""):
        super().__init__(
            parent._spark, f"{parent.path.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        )

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)
