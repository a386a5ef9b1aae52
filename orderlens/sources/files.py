"""Path utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

from orderlens.errors import OrderLensError

# A cluster may disable Spark's `_SUCCESS` marker, so tables that need reliable commit detection use this one.
COMMIT_MARKER = "_COMMITTED"

_WILDCARDS = re.compile(r"([\\\[\]{}*?])")


def join_path(folder: str, name: str) -> str:
    """Join a folder path and an entry name."""
    return f"{str(folder).rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob characters so the path matches literally, since Spark's readers expand wildcards."""
    return _WILDCARDS.sub(r"\\\1", str(path))


def resolve_input_pattern(spark: SparkSession, path: str) -> str:
    """Return the read pattern for a user-supplied path: literal if the path exists, otherwise a glob."""
    return (
        escape_glob(path)
        if _WILDCARDS.search(str(path)) and _glob(spark, escape_glob(path))
        else str(path)
    )


def list_entries(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the entry names that match the pattern. Return an empty list if the folder does not exist."""
    return [
        status.getPath().getName() for status in _glob_in_folder(spark, folder, pattern)
    ]


def has_matching_entry(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in the folder matches the pattern."""
    return len(_glob_in_folder(spark, folder, pattern)) > 0


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def commit(spark: SparkSession, table_path: str, note: str = "") -> None:
    """Atomically write a table's commit marker. Raise if the marker cannot be read back."""
    fs, marker_path = _get_filesystem_and_path(
        spark, join_path(table_path, COMMIT_MARKER)
    )
    temp_path = marker_path.suffix(".draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(note.encode()))
    fs.rename(temp_path, marker_path)
    if read_commit_note(spark, table_path) != note:
        raise OrderLensError(
            f"{table_path} was written but could not be marked as complete"
        )


def read_commit_note(spark: SparkSession, table_path: str) -> str | None:
    """Return the note stored in a table's commit marker, or None if the table is not committed."""
    fs, marker_path = _get_filesystem_and_path(
        spark, join_path(table_path, COMMIT_MARKER)
    )
    if not fs.exists(marker_path):
        return None
    with closing(fs.open(marker_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_committed_tables(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> set[str]:
    """Return the names of the tables in the folder that have a `_COMMITTED` or `_SUCCESS` marker."""
    markers = _glob_in_folder(spark, folder, f"{pattern}/{{{COMMIT_MARKER},_SUCCESS}}")
    return {marker.getPath().getParent().getName() for marker in markers}


def require_safe_overwrite(
    spark: SparkSession, table_path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if the folder contains anything other than the output of a previous Spark write."""
    output_patterns = ",".join(
        ["part-*", "_*", ".*.crc", *(f"{column}=*" for column in partition_by)]
    )
    num_entries = len(_glob_in_folder(spark, table_path, "*"))
    if num_entries and num_entries > len(
        _glob_in_folder(spark, table_path, f"{{{output_patterns}}}")
    ):
        raise OrderLensError(
            f"{table_path} holds files that no job wrote, so it is not replaced"
        )


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if either path contains the other, since writing the output would corrupt the input."""
    shorter, longer = sorted(
        (_qualify_path(spark, input_path), _qualify_path(spark, output_path)), key=len
    )
    if longer.startswith(shorter):
        raise OrderLensError(
            f"the output {output_path} overlaps the input {input_path}"
        )


def _glob_in_folder(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    return _glob(spark, join_path(escape_glob(folder), pattern))


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return join_path(fs.makeQualified(hadoop_path).toString(), "")
