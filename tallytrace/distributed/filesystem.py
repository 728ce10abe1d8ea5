"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os
import re
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

DONE_MARKER = "_DONE"

# Entries Spark writes to an output folder: part files, markers, checksums, partitions and saved model subfolders.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+.*|_.*|\..*\.crc|\w+=.*|metadata|stages")
_GLOB_CHARACTER = re.compile(r"[][*?{}\\]")


class FileInfo(NamedTuple):
    """File metadata, with ``size`` in bytes and ``modified`` in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_raw_path(spark: SparkSession, path: str):
    """Resolve ``path`` on the raw file system, since the local checksum layer hides or rejects some file names."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getRawFileSystem() if "getRawFileSystem" in dir(fs) else fs, hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the file at ``path``, or all files directly in that folder, including hidden files."""
    fs, hadoop_path = _resolve_raw_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Nothing found at {path}")
    # Scan local folders in Python to avoid one JVM call per attribute per file.
    if fs.getUri().getScheme() == "file" and fs.isDirectory(hadoop_path):
        folder = fs.makeQualified(hadoop_path)
        prefix = folder.toString().rstrip("/")
        with os.scandir(folder.toUri().getPath()) as dir_entries:
            stats = {
                entry.name: entry.stat() for entry in dir_entries if entry.is_file()
            }
        return [
            FileInfo(f"{prefix}/{name}", st.st_size, st.st_mtime_ns // 1_000_000)
            for name, st in stats.items()
        ]
    statuses = (entry for entry in fs.listStatus(hadoop_path) if entry.isFile())
    return [
        FileInfo(
            entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
        )
        for entry in statuses
    ]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Stream the contents of ``source`` to a new file at ``target``."""
    (src_fs, src_path), (dst_fs, dst_path) = _resolve_raw_path(
        spark, source
    ), _resolve_path(spark, target)
    with closing(src_fs.open(src_path)) as reader, closing(
        dst_fs.create(dst_path, False)
    ) as writer:
        reader.transferTo(writer)


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in the folder ``path``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_safe_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the output path ``folder/name``, raising if overwriting it would delete anything but Spark output."""
    path = f"{folder}/{name}"
    if unexpected := [
        entry
        for entry in entries(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(entry)
    ]:
        raise FileExistsError(
            f"Refusing to replace {path}: {unexpected[0]!r} isn't part of an earlier output"
        )
    return path


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def mark_done(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to indicate that ``folder`` is fully written."""
    write_text(spark, f"{folder}/{DONE_MARKER}", "")


def is_done(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the completion marker written by ``mark_done``."""
    return exists(spark, f"{folder}/{DONE_MARKER}")


def list_done_folders(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """Return the names of completed subfolders matching ``pattern``, or an empty list if ``parent`` doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, parent)
    markers = fs.globStatus(
        _resolve_path(
            spark, f"{literal(hadoop_path.toString())}/{pattern}/{DONE_MARKER}"
        )[1]
    )
    return [marker.getPath().getParent().getName() for marker in markers or []]


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch table written by this application."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
