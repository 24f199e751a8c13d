"""Readers for the landing zone, where the replication tool writes its files.

Each source table has a table folder that holds its full load. Its change files are stored in
partitions, `<table folder>__ct/<partition>/`, whose names sort chronologically: `20240301`, or
`20240301T000000_20240301T120000`. Each data file has a manifest alongside it.

Jobs use two DataFrames, which can be stored as tables or read directly from the folders:

* a file listing, with `file_path`, `modified_at` and, for manifests, `manifest_json`;
* the lines of the data files, with `file_path`, `line_id` and `line_text`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    inline,
    is_variant_null,
    lit,
    lower,
    map_keys,
    map_values,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keyferry.functions.names import formatted_name
from keyferry.functions.strict_json import (
    cast_number_losslessly,
    has_json_type,
    parse_json_object,
)
from keyferry.functions.times import (
    to_utc_ntz,
    parse_date,
    parse_iso_timestamp,
    parse_timestamp,
)
from keyferry.model import COMMITTED_AT, DEFAULT_FORMAT, FeedFormat
from keyferry.sources import files

CHANGE_FOLDER_SUFFIX = "__ct"
MANIFEST_SUFFIX = ".dfm"
DATA_SUFFIX = ".json"

LISTING_SCHEMA = "file_path string, modified_at timestamp_ntz, manifest_json string"
LINES_SCHEMA = "line_id bigint, file_path string, line_text string"

# Marks a string column that is a fallback for another type and so accepts any JSON scalar.
ANY_SCALAR_METADATA = {"takes_any_scalar": True}

_CHANGE_FILE_PATTERN = rf"{CHANGE_FOLDER_SUFFIX}/([^/._][^/]*)/[^/]*\z"
_FILE_NAME_PATTERN = r"/[^/]*\z"


def with_location(df: DataFrame) -> DataFrame:
    """Add `table_folder` and `partition` from `file_path`. The partition is null for full loads."""
    partition = regexp_extract("file_path", _CHANGE_FILE_PATTERN, 1)
    return df.withColumns(
        {
            "table_folder": regexp_replace(
                "file_path", f"{_CHANGE_FILE_PATTERN}|{_FILE_NAME_PATTERN}", ""
            ),
            "partition": nullif(partition, lit("")),
        }
    )


def read_listing(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """List the non-empty files under `root` by relative path, without reading the data files.

    Args:
        folders: The folders to list, relative to `root`. Defaults to all folders.
    """
    paths = [files.literal(f"{root}/{folder}") for folder in folders]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    modified_at = to_utc_ntz(col("modificationTime"))
    listing = files_df.select(
        _relative_path(spark, root), modified_at.alias("modified_at")
    )
    return listing.join(read_manifest_files(spark, root, folders), "file_path", "left")


def read_manifest_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """Read each manifest file in the folders as a single unparsed, multi-line JSON string."""
    documents = spark.read.text(
        [files.literal(f"{root}/{folder}") for folder in folders],
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{MANIFEST_SUFFIX}",
    )
    return documents.select(
        _relative_path(spark, root), col("value").alias("manifest_json")
    )


def read_lines(spark: SparkSession, root: str, file_paths: Sequence[str]) -> DataFrame:
    """Read the lines of the given data files under `root`. `line_id` increases within each file.

    Large files are read in blocks. Every line is at least one byte long, so adding its number
    within the block to the block's offset preserves line order without counting the whole file.
    """

    def assign_line_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_ids: dict[tuple, int] = {}
        for batch in batches:
            runs = (
                pc.run_end_encode(batch[name]).run_ends
                for name in ("file_path", "line_id")
            )
            start = 0
            for end in np.union1d(*runs):
                lines, start = batch[start:end], end
                block_key = lines["file_path"][0].as_py(), lines["line_id"][0].as_py()
                line_ids = (
                    last_ids.get(block_key, block_key[1]) + 1 + np.arange(len(lines))
                )
                last_ids[block_key] = line_ids[-1]
                yield lines.set_column(0, "line_id", pa.array(line_ids))

    lines = spark.read.text(
        [files.literal(f"{root}/{path}") for path in file_paths]
    ).select(
        col("_metadata.file_block_start").alias("line_id"),
        _relative_path(spark, root),
        col("value").alias("line_text"),
    )
    return lines.mapInArrow(assign_line_ids, LINES_SCHEMA)


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, as parsing lines is far slower than reading them."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    feed_format: FeedFormat = DEFAULT_FORMAT,
    *,
    strict_text: bool = True,
    spellings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each `line_text` into the typed columns of `schema`.

    Missing fields and values that cannot be cast become null; unknown fields are ignored.
    Numbers are never rounded to fit. The added `fits` column indicates whether the line is a
    single JSON object whose values all conform to the schema.

    Args:
        strict_text: Whether string columns accept only JSON strings. If false, they accept any
            value as its JSON text.
        spellings: Maps column names to JSON field names where they differ. If given, fields are
            matched by lowercased name. By default they are matched by normalized name.
    """
    normalize = formatted_name if spellings is None else lambda name: lower(name)
    fields = {name: (spellings or {}).get(name, name).lower() for name in schema.names}
    extracted = (
        lines.withColumn("_fields", parse_json_object(col("line_text")))
        .withColumn(
            "_last_name_first", reverse(transform(map_keys("_fields"), normalize))
        )
        .withColumns(
            {f"_value_{name}": _field_value(field) for name, field in fields.items()}
        )
    )

    typed_cols = []
    checks = [col("_fields").isNotNull()]
    for column in schema:
        value = col(f"_value_{column.name}")
        typed_cols.append(
            _cast_value(value, column, feed_format, strict_text).alias(column.name)
        )
        is_valid = (
            value.isNull() | is_variant_null(value) | col(column.name).isNotNull()
        )
        allow_malformed = column.name == COMMITTED_AT and feed_format.iso_times
        checks.append(
            is_valid | has_json_type(value, "STRING") if allow_malformed else is_valid
        )
    parsed = struct(*schema.names, reduce(and_, checks).alias("fits"))
    # The generator blocks predicate pushdown, which would repeat the parsing for each filter.
    return extracted.select("*", *typed_cols).select(
        *lines.columns, inline(array(parsed))
    )


def _field_value(name: str) -> Column:
    """Return the value of the named JSON field, using the last occurrence if it is duplicated."""
    position_from_end = nullifzero(array_position("_last_name_first", name).cast("int"))
    return element_at(map_values("_fields"), -position_from_end)


def _cast_value(
    value: Column, column: StructField, feed_format: FeedFormat, strict_text: bool
) -> Column:
    def cast_if_json_type(*json_types: str) -> Column:
        return when(has_json_type(value, *json_types), value.try_cast(column.dataType))

    text = value.try_cast("string")
    numeric_types = ("BIGINT", "DECIMAL", "DOUBLE")
    match column.dataType:
        case IntegralType() if not feed_format.sized_integers:
            return cast_if_json_type("BIGINT")
        case IntegralType() | DecimalType():
            return cast_number_losslessly(value, column.dataType, col("line_text"))
        case FractionalType():
            return cast_if_json_type(*numeric_types)
        case BooleanType():
            return cast_if_json_type("BOOLEAN")
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return (
                parse_iso_timestamp(text)
                if feed_format.iso_times
                else parse_timestamp(text)
            )
        case StringType() if column.metadata == ANY_SCALAR_METADATA:
            return cast_if_json_type("STRING", "BOOLEAN", *numeric_types)
        case StringType() if strict_text:
            return cast_if_json_type("STRING")
    return value.try_cast(column.dataType)


def _relative_path(spark: SparkSession, root: str) -> Column:
    start_position = lit(len(files.qualify_path(spark, root)) + 2)
    return substr(files.source_path(), start_position).alias("file_path")
