"""Read and audit CSV files in the landing zone, where each file has its own header.

The input has one row per file, with its ``object_key`` and ``csv_text``. Spark's CSV reader applies one
header to all files, so the text is parsed with column expressions instead. A file's header and records are in
the same row, so no join is needed, and malformed lines never raise an error.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from marketmill import schemas
from marketmill.functions import parsing
from marketmill.functions.csv_text import csv_fields, csv_lines
from marketmill.functions.measures import null_to_zero
from marketmill.operators.frames import with_columns_no_pushdown

# Candidate types for schema inference, in order of precedence, each with a predicate for matching values.
_TYPE_CHECKS = {
    "bigint": lambda text: parsing.parse_integer(text, schemas.BIGINT).isNotNull(),
    "double": parsing.is_decimal_number,
    "boolean": lambda text: parsing.matches_pattern(text, "(?i)true|false"),
    "date": lambda text: parsing.parse_date(text).isNotNull(),
    "timestamp": lambda text: parsing.parse_iso_time(text).isNotNull(),
}

# Number of records shuffled as one chunk to the task that parses them.
_RECORDS_PER_CHUNK = 1000


def _dataset_name() -> Column:
    return substring_index("object_key", "/", 1)


def _parse_csv_files(files: DataFrame, header_expr: Column) -> DataFrame:
    """Return one row per record with its ``fields``, plus a sentinel row per file with null ``fields``.

    Every row includes ``object_key`` and ``header_expr``, which is evaluated once per file from the ``header``
    column. The task that reads a file only splits it into chunks of lines, so large files are parsed in parallel.
    """
    records = array_append(F.slice("lines", 2, size("lines")), lit(None).cast("string"))
    chunk_starts = sequence(lit(1), size("records"), lit(_RECORDS_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("records", start, _RECORDS_PER_CHUNK)
    )
    files_with_lines = files.withColumn("lines", csv_lines(col("csv_text")))
    raw_records = (
        with_columns_no_pushdown(
            files_with_lines, header=csv_fields(get("lines", 0)), records=records
        )
        .select(
            "object_key",
            header_expr,
            posexplode_outer(chunks).alias("chunk_no", "chunk"),
        )
        .hint("rebalance", "object_key", "chunk_no")
        .withColumn("record", explode_outer("chunk"))
        .drop("chunk_no", "chunk")
    )
    return raw_records.withColumn("fields", csv_fields(col("record")))


def read_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Return all records in the files, with their ``object_key`` and the schema's columns as strings.

    A value is null if the column is missing from the file's header, the line is too short or the field is empty.
    """
    field_indexes = array(
        *((array_position("header", name) - 1).cast("int") for name in schema.names)
    )
    value_columns = (
        parsing.empty_to_null(get("fields", col("places")[index])).alias(name)
        for index, name in enumerate(schema.names)
    )
    return (
        _parse_csv_files(files, field_indexes.alias("places"))
        .filter(isnotnull("record"))
        .select("object_key", *value_columns)
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the type of every column in each dataset as the first candidate type matching all its values.

    All records with the same field count as their header are checked, so a single mismatched value widens the
    type. If a header has duplicate column names, the first occurrence is used.
    """
    fields, value = col("fields"), col("value")
    cells = (
        _parse_csv_files(files, col("header"))
        .select(_dataset_name().alias("dataset"), "header", fields)
        .select("*", posexplode_outer("header").alias("place", "column_name"))
        .filter(array_position("header", col("column_name")) == col("place") + 1)
        .withColumn("field", when(size(fields) == size("header"), get(fields, "place")))
        .withColumn("value", parsing.empty_to_null(col("field")))
    )
    type_bits = {name: 1 << index for index, name in enumerate(_TYPE_CHECKS)}
    type_mask = reduce(
        add,
        (
            when(check(value), type_bits[name]).otherwise(0)
            for name, check in _TYPE_CHECKS.items()
        ),
    )
    column_stats = cells.groupBy("dataset", "column_name").agg(
        bit_and(when(value.isNotNull(), type_mask)).alias("fitting"),
        count_if(fields.isNull()).alias("file_count"),
        count(value).alias("value_count"),
    )
    candidate_types = (
        when(col("fitting").bitwiseAND(bit) > 0, name)
        for name, bit in type_bits.items()
    )
    inferred_type = coalesce(*candidate_types, lit("string")).alias("inferred_type")
    return column_stats.select(
        "dataset", "column_name", inferred_type, "file_count", "value_count"
    )


def _classify_header() -> Column:
    header = col("header")
    expected_header = coalesce(
        *(
            when(_dataset_name() == name, lit(schema.names))
            for name, schema in schemas.UPLOAD_SCHEMAS.items()
        )
    )
    return (
        when(header.isNull(), "none")
        .when(header == expected_header, "expected")
        .when(sort_array(header) == sort_array(expected_header), "reordered")
        .otherwise("different")
    )


def audit_files(files: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Report whether each landed or requested file exists, its request and record counts, and its header state."""
    header_info = struct(
        _classify_header().alias("header_state"), size("header").alias("width")
    ).alias("shape")
    is_ragged = isnotnull("record") & (size("fields") != col("shape.width"))
    file_stats = (
        _parse_csv_files(files, header_info)
        .groupBy("object_key", col("shape.header_state").alias("header_state"))
        .agg(
            count("record").alias("record_count"),
            count_if(is_ragged).alias("ragged_records"),
        )
    )
    return file_stats.join(
        valid_requests.groupBy("object_key").count(), "object_key", "full"
    ).select(
        "object_key",
        isnotnull("header_state").alias("file_found"),
        null_to_zero("count").alias("valid_requests"),
        "record_count",
        "ragged_records",
        "header_state",
    )
