"""Readers and writers for UTF-8 CSV files with a header row."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, substr
from pyspark.sql.types import StructType

from marketmill import schemas
from marketmill.errors import UnreadableInputError
from marketmill.operators.conform import conform_to_schema
from marketmill.sources.files import FileEntry, Folder, opening

# RFC 4180: quotes are escaped by doubling them, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's readers skip paths matching this pattern. The driver reads those files instead, up to a total size limit.
_IGNORED_FILE_PATTERN = r"(?:^|/)[_.]|\._COPYING_$"
_MAX_SKIPPED_FILE_BYTES = 64 * 2**20

_LARGEST_FILE = 2**31 - 16


def _reader_options(multi_line: bool) -> dict:
    # With enforceSchema disabled, a mismatched header fails the read instead of populating the wrong columns.
    return {**CSV_OPTIONS, "multiLine": multi_line, "enforceSchema": False}


def read_upload(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read the schema's columns as strings from CSV files that share the same header.

    The header may list the columns in any order and include extra columns. ``multi_line`` allows line breaks
    in quoted fields, but makes files non-splittable, so each is read by a single task.
    """
    with opening("CSV files", path):
        df = spark.read.options(**_reader_options(multi_line)).csv(path)
    return conform_to_schema(df, schemas.to_string_schema(schema), path)


def stream_uploads(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = 10_000,
    multi_line: bool = False,
) -> DataFrame:
    """Stream CSV files from a directory with all columns as strings. Headers must match the schema's column order."""
    reader = spark.readStream.schema(schemas.to_string_schema(schema)).options(
        **_reader_options(multi_line)
    )
    with opening("CSV files", path):
        return reader.option("maxFilesPerTrigger", files_per_batch).csv(path)


def _list_landed_files(root: Folder, prefix: str = "") -> Iterator[FileEntry]:
    """Recursively list files by relative path, excluding Hadoop's ``_SUCCESS`` markers and checksum files."""
    for name, size in root.entries(prefix):
        if size is None:
            yield from _list_landed_files(root, f"{prefix}{name}/")
        elif name != "_SUCCESS" and not name.endswith(".crc"):
            yield FileEntry(prefix + name, size)


def _read_spark_skipped_files(root: Folder) -> list[tuple[str, bytes]]:
    """Read the files that Spark skips on the driver: empty files and paths matching ``_IGNORED_FILE_PATTERN``."""
    files = list(_list_landed_files(root))
    if oversized := [key for key, size in files if size > _LARGEST_FILE]:
        raise UnreadableInputError(
            f"{oversized[0]} in {root.path} is too large for one row; read it with read_upload"
        )
    skipped_files = [
        (key, size)
        for key, size in files
        if not size or re.search(_IGNORED_FILE_PATTERN, key)
    ]
    if sum(size for _, size in skipped_files) > _MAX_SKIPPED_FILE_BYTES:
        raise UnreadableInputError(
            f"too much in {root.path} has names that start with _ or a point, which Spark skips"
        )
    return [(key, root.read_bytes(key)) for key, _ in skipped_files]


def read_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, with its relative path as ``object_key`` and content as ``csv_text``.

    This is the input to ``plans.uploads``, intended for many moderately sized files with differing headers. No file
    is silently skipped; an unreadable file raises ``UnreadableInputError``.
    """
    folder = Folder(spark, root)
    with opening("landed files", root):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(root)
        )
        skipped_files = _read_spark_skipped_files(folder)
    object_key = substr("path", lit(len(folder.qualified_path()) + 2))
    files_df = files_df.filter(~object_key.rlike(_IGNORED_FILE_PATTERN)).select(
        object_key.alias("object_key"), "content"
    )
    if skipped_files:
        files_df = files_df.union(spark.createDataFrame(skipped_files, files_df.schema))
    return files_df.select(
        "object_key", make_valid_utf8(col("content").cast("string")).alias("csv_text")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)
