"""File system utilities for HDFS, object stores and local disks."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._uri = getattr(spark._jvm, "java.net.URI")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names directly under ``directory``, or an empty list if it is missing."""
        entries = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return [entry.getPath().getName() for entry in entries]

    def total_size(self, uris: list[str]) -> int:
        """Return the total size in bytes of ``uris``, given in ``DataFrame.inputFiles`` format."""
        return sum(
            self._files.getFileStatus(self._path(self._uri(uri))).getLen()
            for uri in uris
        )

    def fingerprint(self, path: str) -> str:
        """Hash the path, size and modification time of every file at or below ``path``."""
        file_metadata = []
        statuses = [self._files.getFileStatus(self._path(path))]
        while statuses:
            status = statuses.pop()
            if status.isDirectory():
                statuses += self._files.listStatus(status.getPath())
            else:
                file_path = status.getPath().toString()
                file_metadata.append(
                    f"{file_path} {status.getLen()} {status.getModificationTime()}"
                )
        return hashlib.sha256("\n".join(sorted(file_metadata)).encode()).hexdigest()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_file(self, source: str, target: str) -> None:
        """Copy a file from any file system to a new path on this one, with no local checksum file."""
        target_fs = (
            self._files.getRawFileSystem()
            if self._files.getScheme() == "file"
            else self._files
        )
        source_path = self._path(source)
        copy_args = (
            source_path.getFileSystem(target_fs.getConf()),
            source_path,
            target_fs,
            self._path(target),
        )
        self._tools.copy(*copy_args, False, False, target_fs.getConf())

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target`` unless the target exists. Return whether it succeeded."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        return not self.exists(target) and self._files.rename(
            self._path(source), target_path
        )

    def create_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._files.mkdirs(self._path(path))
        self._files.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a directory from ``create_temporary_folder`` early. Other paths are ignored."""
        if self._files.cancelDeleteOnExit(self._path(path)):
            self._files.delete(self._path(path), True)


def require_paths(spark: SparkSession, paths: list[str]) -> None:
    """Raise ``FileNotFoundError`` listing any of ``paths`` that do not exist."""
    missing = [path for path in paths if not FileSystem(spark, path).exists(path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")
