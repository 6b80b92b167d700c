"""Shared storage access for Python tasks: mounted folders, HDFS and the object stores that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


class SharedFolder:
    """A folder accessible from every executor, given as a fully qualified Hadoop path."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            self._system = fs.LocalFileSystem()
            self._path = "/" + folder.removeprefix("file:").lstrip("/")
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", folder), safe=":/@")
            )

    def make(self) -> None:
        self._system.create_dir(self._path)

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._path}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        return self._system.open_output_stream(f"{self._path}/{name}", compression=None)

    @contextmanager
    def create_whole(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` once the write completes."""
        with self.create(f"_{name}.open") as stream:
            yield stream
        self._system.move(f"{self._path}/_{name}.open", f"{self._path}/{name}")


class WorkFile(SharedFolder):
    """A scratch file that one task attempt repeatedly rewrites sequentially. Only the latest version is kept."""

    def __enter__(self) -> "WorkFile":
        self._versions = []
        self._next_version().close()
        return self

    def __exit__(self, *exc_info) -> None:
        while self._versions:
            self._drop_oldest()

    def read(self) -> bytes:
        with self.open(self._versions[-1]) as stream:
            return stream.read()

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        """Yield a reader for the current version and a writer for the next one."""
        with self.open(self._versions[-1]) as reader, self._next_version() as writer:
            yield reader, writer
        self._drop_oldest()

    def _next_version(self) -> pa.NativeFile:
        name = f"work-{uuid.uuid4().hex}"
        stream = self.create(name)
        self._versions.append(name)
        return stream

    def _drop_oldest(self) -> None:
        self._system.delete_file(f"{self._path}/{self._versions.pop(0)}")
