"""File utilities that use the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

# Longer listings are fetched as a DataFrame instead of entry by entry over Py4J.
_SHORT_LISTING = 200


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether any file or directory matches the glob."""
    file_system, pattern = _resolve_hadoop_path(spark, glob)
    return bool(file_system.globStatus(pattern))


def list_files(
    spark: SparkSession, path: str, subfolders: str | None = None
) -> dict[str, int]:
    """Return sizes by path for the non-hidden files directly in a directory, or for a single file.

    Args:
        subfolders: A glob. If given, list the files in the matching subdirectories instead.
    """
    glob = f"{literal(path)}/{subfolders}" if subfolders else literal(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if subfolders:
        entries = (
            file_system.globStatus(_resolve_hadoop_path(spark, f"{glob}/*")[1]) or []
        )
    else:
        entries = (
            file_system.listStatus(hadoop_path)
            if file_system.exists(hadoop_path)
            else []
        )
    if len(entries) > _SHORT_LISTING:
        depth = entries[0].getPath().toString().count("/")
        file_rows = (
            spark.read.load(glob, "binaryFile").select("path", "length").collect()
        )
        return {file: size for file, size in file_rows if file.count("/") == depth}
    sizes = {
        entry.getPath().toString(): entry.getLen()
        for entry in entries
        if entry.isFile()
    }
    return {
        file: size for file, size in sizes.items() if base_name(file)[0] not in "._"
    }


def find_last_folder(spark: SparkSession, parent: str) -> str | None:
    """Return the name of the lexicographically last non-hidden subdirectory, if any."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{literal(parent)}/[^._]*")
    entries_desc = reversed(file_system.globStatus(pattern) or [])
    return next(
        (entry.getPath().getName() for entry in entries_desc if entry.isDirectory()),
        None,
    )


def find_last_numbered_path(spark: SparkSession, folder: str) -> str | None:
    """Return the lexicographically last path in `folder` whose name starts with a digit, if any."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{literal(folder)}/[0-9]*")
    sorted_entries = file_system.globStatus(pattern)
    return sorted_entries[-1].getPath().toString() if sorted_entries else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as Spark reports it: absolute, with a scheme and no trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def source_path() -> Column:
    """Return each row's source file path in `qualify_path` format, undoing Spark's URL encoding."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rsplit("/", 1)[-1]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file using `create_file_atomically`."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, without overwriting an existing file."""
    temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory, failing if the destination exists."""
    file_system, target = _resolve_hadoop_path(spark, destination)
    if file_system.exists(target):
        raise FileExistsError(destination)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"cannot rename {source} to {destination}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class ManagedFolder:
    """A uniquely named directory. Only these directories and their files are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def files(self, subfolders: str | None = None) -> dict[str, int]:
        """Return sizes by path for the directory's non-hidden files. See `list_files`."""
        return list_files(self._spark, self.path, subfolders)

    def remove_file(self, path: str) -> None:
        """Delete a file in this directory, given its path as returned by `files`."""
        if not path.startswith(f"{qualify_path(self._spark, self.path)}/"):
            raise ValueError(f"{path} is not in {self.path}")
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, False)

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
