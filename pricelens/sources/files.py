"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote, urlparse

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def input_files(df: DataFrame) -> Sequence[str]:
    """Return a DataFrame's input files. Unlike ``inputFiles``, keep the list in the JVM and fetch names on demand."""
    return df._jdf.inputFiles()


class FileSystemPath:
    """A file or folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        # Looking up a class by its fully qualified name takes one JVM call instead of one per package.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exact_glob(self) -> str:
        """Return the absolute path with glob characters escaped, since Spark's readers treat paths as globs."""
        return re.sub(
            r"[\\{}\[\]*?]",
            r"\\\g<0>",
            self._files.makeQualified(self._path).toString(),
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether the path, which may be a glob as accepted by Spark's readers, matches anything."""
        return self.exists() or bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, glob: str) -> list[str]:
        """Return the sorted names in this folder that match the glob, or an empty list if the folder is missing."""
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
        entries = (
            self._files.listStatus(self._path, glob_filter) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, path: str) -> None:
        """Rename this file or folder to ``path``, which must not exist. Object stores do this file by file."""
        target = FileSystemPath(self._spark, path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def move_over(self, path: str) -> None:
        """Rename this file to ``path``, overwriting any existing file."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        overwrite = self._array(
            hadoop_fs.Options.Rename, [hadoop_fs.Options.Rename.OVERWRITE]
        )
        hadoop_fs.FileUtil.rename(
            self._files, self._path, FileSystemPath(self._spark, path)._path, overwrite
        )

    def mounted_path(self) -> str | None:
        """Return the local path of a ``file:`` URI, assumed to be mounted on every node, or None for other schemes."""
        uri = urlparse(self.uri())
        return unquote(uri.path) if uri.scheme == "file" else None

    def can_concatenate(self) -> bool:
        """Return whether the file system concatenates files natively, as HDFS does without copying data."""
        return self._files.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(self, paths: Sequence[str]) -> None:
        """Append other files from the same folder to this one, removing the source files."""
        source_paths = [FileSystemPath(self._spark, path)._path for path in paths]
        self._files.concat(
            self._path,
            self._array(self._spark._jvm.org.apache.hadoop.fs.Path, source_paths),
        )

    def _array(
        self, element_type: JavaClass, elements: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._spark.sparkContext._gateway.new_array(element_type, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create this folder and its parents, unless they exist."""
        self._files.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create a new folder that is deleted on application exit, and return a callback that deletes it earlier."""
        if self.exists():
            raise FileExistsError(self.uri())
        self.create_folder()
        self._files.deleteOnExit(self._path)
        return lambda: self._files.delete(self._path, True)
