"""File listing and small-file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_class = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        path = self._path_class(str(folder))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        # The local file system's checksum layer cannot handle file names that contain a colon.
        if is_instance_of(
            spark.sparkContext._gateway,
            self._system,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        ):
            self._system = self._system.getRawFileSystem()
        self.folder = self._system.makeQualified(path).toString()
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _locate(self, name: str):
        return self._path_class(self.path(name))

    def uri(self, name: str) -> str:
        return self._locate(name).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of path components from the file system root to this folder."""
        return self._locate("").depth()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, skipping hidden ones that start with a dot or an underscore."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def walk(self, subfolder: str = "") -> Iterator[str]:
        """Recursively yield every file under a subfolder, including hidden files."""
        for status in self._system.listStatus(self._locate(subfolder)):
            name = subfolder + status.getPath().getName()
            yield from self.walk(f"{name}/") if status.isDirectory() else [name]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size of each file directly in this folder that matches a glob pattern, including hidden files."""
        statuses = self._system.listStatus(self._locate(""), self._glob_class(pattern))
        return {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def new_name(self, subfolder: str) -> str:
        """Generate a unique name under a subfolder and record it as owned by this instance."""
        name = f"{subfolder}/{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def remove_if_own(self, name: str) -> bool:
        """Recursively delete ``name``, but only if it was generated by this instance's ``new_name``."""
        return name in self._own and self._system.delete(self._locate(name), True)

    def move_in(self, source: str, name: str) -> None:
        """Move the file or folder at the full path ``source`` to ``name``. Raises if the target already exists."""
        target = self._locate(name)
        if self._system.exists(target):
            raise FileExistsError(self.path(name))
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._path_class(source), target):
            raise OSError(f"Could not move {source} to {self.path(name)}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(self.path(temp_name), name)


class TemporaryFolder(HadoopFolder):
    """A new, randomly named folder under ``parent``. It is deleted on JVM exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._locate("")
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
