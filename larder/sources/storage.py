"""List directories and manage small marker files on local disks, HDFS and object stores."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


class Storage:
    """Wrapper around a session's Hadoop FileSystem API. Accepts paths or URIs."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = self._class("org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _resolve(self, path: str):
        jpath = self._path_class(str(path))
        return jpath.getFileSystem(self._configuration), jpath

    def uri(self, path: str) -> str:
        """Return a fully qualified URI for readers unaware of the session's default file system."""
        fs, jpath = self._resolve(path)
        return fs.makeQualified(jpath).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, jpath = self._resolve(path)
        return fs.exists(jpath)

    def is_complete(self, table_dir: str) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.exists(join(table_dir, "_SUCCESS"))

    def names(self, directory: str) -> list[str]:
        """Return the sorted, non-hidden names in a small directory, or ``[]`` if it is missing."""
        fs, jpath = self._resolve(directory)
        if not fs.exists(jpath):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(jpath))
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def any_data_file(self, path: str) -> str | None:
        """Return any one file at or under a path, skipping empty and hidden files."""
        fs, jpath = self._resolve(path)
        status = fs.getFileStatus(jpath)
        if status.isFile():
            return str(path) if status.getLen() else None
        entries = fs.listStatusIterator(jpath)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES) and (
                data_file := self.any_data_file(join(path, name))
            ):
                return data_file
        return None

    def data_files(self, path: str) -> dict[str, int]:
        """Map each file at or under a path to its size, skipping empty and hidden files."""
        fs, jpath = self._resolve(path)
        sizes, stack = {}, [fs.getFileStatus(jpath)]
        while stack:
            status = stack.pop()
            if status.isDirectory():
                for entry in fs.listStatus(status.getPath()):
                    if not entry.getPath().getName().startswith(_HIDDEN_PREFIXES):
                        stack.append(entry)
            elif size := status.getLen():
                sizes[status.getPath().toString()] = size
        return dict(sorted(sizes.items()))

    def first_line(self, path: str) -> str:
        """Return the first non-blank line of a text file, decompressing it if needed."""
        fs, jpath = self._resolve(path)
        codec_factory_class = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_class(self._configuration).getCodec(jpath)
        stream = codec.createInputStream(fs.open(jpath)) if codec else fs.open(jpath)
        stream_reader = self._class("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._class("java.io.BufferedReader")(stream_reader)) as reader:
            return next(filter(str.strip, iter(reader.readLine, None)), "")

    def parquet_schema(self, path: str) -> str:
        """Return the schema in a Parquet file's footer as a string."""
        _, jpath = self._resolve(path)
        input_file_class = self._class("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_class = self._class("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(input_file_class.fromPath(jpath, self._configuration))
        ) as reader:
            return reader.getFileMetaData().getSchema().getFields().toString()

    def read_text(self, path: str) -> str:
        fs, jpath = self._resolve(path)
        stream = fs.open(jpath)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, jpath = self._resolve(path)
        stream = fs.create(jpath, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Raises if the target already exists."""
        fs, jpath = self._resolve(target)
        fs.mkdirs(jpath.getParent())
        if fs.exists(jpath) or not fs.rename(self._path_class(source), jpath):
            raise FileExistsError(target)

    def commit_text(self, directory: str, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises if it already exists."""
        temp_path = join(directory, f"_draft-{uuid.uuid4().hex}")
        self.write_text(temp_path, text)
        self.move(temp_path, join(directory, name))
