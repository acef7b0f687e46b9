"""File and folder operations on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path resolved with the session's Hadoop configuration (local, HDFS or an object store)."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._handles
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, as recorded in the catalog."""
        fs, path = self._handles
        return fs.makeQualified(path).toString()

    def size_in_bytes(self) -> int:
        fs, path = self._handles
        return fs.getContentSummary(path).getLength()

    def children_holding(self, file_name: str, pattern: str = "*") -> list[str]:
        """Return the names of direct subfolders that match a glob and contain ``file_name``."""
        fs, path = (self / pattern / file_name)._handles
        return [
            status.getPath().getParent().getName()
            for status in fs.globStatus(path) or []
        ]

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and subfolders that match a glob pattern."""
        fs, path = (self / pattern)._handles
        return sorted(
            status.getPath().getName() for status in fs.globStatus(path) or []
        )

    def ensure_replaceable(self) -> None:
        """Raise if the path contains anything but Spark output, as overwriting would delete it."""
        if not self.exists():
            return
        fs, path = self._handles
        _, spark_output_glob = (self / "{part-*,_*,.*.crc}")._handles
        if len(fs.listStatus(path)) > len(fs.globStatus(spark_output_glob) or []):
            raise FileExistsError(
                f"{self.path} holds other files, so it will not be replaced"
            )

    def rename_to(self, target: Folder) -> None:
        """Rename this folder or file to ``target``, which must not already exist."""
        fs, path = self._handles
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not fs.rename(path, target._handles[1]):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def replace(self, target: Folder) -> None:
        """Move this file to ``target``, overwriting any existing file."""
        (fs, path), target_path, jvm = (
            self._handles,
            target._handles[1],
            self.spark._jvm,
        )
        if fs.isDirectory(target_path):
            raise FileExistsError(
                f"{target.path} is a folder, so it will not be replaced"
            )
        fs.mkdirs(target_path.getParent())
        # FileSystem.rename only overwrites on the local file system.
        if fs.getScheme() == "file" and fs.rename(path, target_path):
            return
        hadoop = jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(path, target_path, options)

    def read_note(self, file_name: str) -> str | None:
        """Read a small text file in this folder. Return None if it is missing or empty."""
        file = self / file_name
        return file.read_bytes().decode() or None if file.exists() else None

    def read_bytes(self) -> bytes:
        """Read the whole file at this path into memory. Intended for small files."""
        fs, path = self._handles
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, file_name: str, text: str) -> None:
        fs, path = (self / file_name)._handles
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_joined(self, files: Iterable[Folder]) -> None:
        """Concatenate ``files`` by streaming them, in order, into the file at this path."""
        fs, path = self._handles
        output_stream = fs.create(path, True)
        try:
            for file in files:
                source_fs, source_path = file._handles
                input_stream = source_fs.open(source_path)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def commit_note(self, file_name: str, text: str) -> None:
        """Write a text file atomically, so a crash leaves either the old or the new content."""
        self.write_note(f"{file_name}.new", text)
        (self / f"{file_name}.new").replace(self / file_name)

    @cached_property
    def _handles(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created by this run. The library only deletes folders of this type."""

    @classmethod
    def claim(cls, folder: Folder) -> ManagedFolder:
        """Take ownership of a folder that does not exist yet."""
        if folder.exists():
            raise FileExistsError(f"{folder.path} already exists")
        return cls(folder.spark, folder.path)

    def remove(self) -> None:
        fs, path = self._handles
        fs.delete(path, True)
