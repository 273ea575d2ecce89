"""File utilities for any storage that Spark can access, built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder. ``uri_name`` is its URI-encoded name, matching ``_metadata.file_name``."""

    path: str
    name: str
    uri_name: str
    size: int
    modified: int


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class FileSystemClient:
    """File system client using the session's Hadoop configuration. Has no delete operations."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")

    def _class(self, name: str):
        return getattr(self._gateway.jvm, name)

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def entries(self, location: str) -> list[FileEntry]:
        """List a folder's non-hidden entries, or the file itself. Empty if the path is missing."""
        fs, path = self._resolve(location)
        if not fs.exists(path):
            return []
        entries = []
        for status in fs.listStatus(path):
            child = status.getPath()
            name = child.getName()
            if not name.startswith(("_", ".")):
                uri_name = child.toUri().getRawPath().rpartition("/")[2]
                size = status.getLen()
                modified = status.getModificationTime()
                entries.append(
                    FileEntry(child.toString(), name, uri_name, size, modified)
                )
        return entries

    def total_size(self, location: str) -> int:
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def is_compressed(self, location: str) -> bool:
        codec_factory = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return (
            codec_factory(self._configuration).getCodec(self._path(location))
            is not None
        )

    def copy_start(self, source: str, target: str, size: int) -> None:
        """Stream the first ``size`` bytes of a file into a new one."""
        (source_fs, source_path), (target_fs, target_path) = self._resolve(
            source
        ), self._resolve(target)
        bounded_stream_cls = self._class(
            "org.apache.commons.io.input.BoundedInputStream"
        )
        streams = bounded_stream_cls(
            source_fs.open(source_path), size
        ), target_fs.create(target_path, False)
        self._class("org.apache.hadoop.io.IOUtils").copyBytes(
            *streams, self._configuration, True
        )

    def write_text(self, location: str, text: str) -> None:
        fs, path = self._resolve(location)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, location: str, text: str) -> bool:
        """Atomically create a file and its folder, unless another writer creates them first.

        Returns whether the file now holds ``text``. The folder is renamed rather than the file,
        because on local file systems a rename overwrites a file but never a non-empty folder.
        """
        parent, folder, name = location.rsplit("/", 2)
        staging_path = join(parent, generate_unique_name("_pending"))
        self.write_text(join(staging_path, name), text)
        fs, path = self._resolve(staging_path)
        fs.rename(path, self._path(join(parent, folder)))
        return self.read_text(location) == text

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; raise ``FileExistsError`` if ``target`` already exists."""
        fs, path = self._resolve(target)
        if fs.exists(path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")

    def replace_file(self, source: str, target: str) -> None:
        """Rename a fully written file to ``target``, overwriting any existing file."""
        fs, path = self._resolve(target)
        context = self._class("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context.rename(self._path(source), path, options)
