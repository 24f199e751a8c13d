"""Parsing of manifests, the JSON files that define each source column's ordinal and mask bit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    get,
    inline,
    lower,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keyferry.functions.names import normalize_name, formatted_name
from keyferry.functions.strict_json import parse_json_object
from keyferry.functions.types import MAX_DECIMAL_PRECISION, narrowest_common_type
from keyferry.model import (
    DEFAULT_FORMAT,
    HEADER_PREFIX,
    FeedFormat,
    LayoutError,
    TableKey,
)
from keyferry.sources import files
from keyferry.sources.landed import (
    CHANGE_FOLDER_SUFFIX,
    MANIFEST_SUFFIX,
    ANY_SCALAR_METADATA,
    read_manifest_files,
    with_location,
)

# Maps each manifest column type to the narrowest Spark type that can represent it.
_SPARK_TYPES = {
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "INT1": ByteType(),
    "INT2": ShortType(),
    "INT4": IntegerType(),
    "INT8": LongType(),
    "REAL4": DoubleType(),
    "REAL8": DoubleType(),
    "STRING": StringType(),
    "UINT1": ShortType(),
    "UINT2": IntegerType(),
    "UINT4": LongType(),
    "UINT8": DecimalType(20),
}
# Used for NUMERIC without a precision. Lines with more digits are kept as corrupt records.
_UNSIZED_NUMERIC = DecimalType(MAX_DECIMAL_PRECISION, 12)

_ENTRIES_TYPE = (
    "array<struct<name:string,ordinal:bigint,type:string,primaryKeyPos:bigint>>"
)
_SIZED_ENTRIES_TYPE = (
    "array<struct<name:string,ordinal:int,type:string,precision:int,scale:int>>"
)


def manifest_entries(entries_type: str = _ENTRIES_TYPE) -> Column:
    """Return the column entries of a listed file, or null if it is not a valid manifest.

    A valid manifest is well-formed JSON with a non-empty `dataInfo.columns` list.
    """
    data_info = parse_json_object(col("manifest_json"))["dataInfo"]
    entries = try_variant_get(data_info, "$.columns", entries_type)
    non_empty = get(F.filter(array(entries), lambda arr: array_size(arr) > 0), 0)
    return when(col("file_path").endswith(MANIFEST_SUFFIX), non_empty)


def parse_change_manifests(listing: DataFrame) -> DataFrame:
    """Return the valid change manifests as (table_folder, partition, file_path, entries)."""
    change_files = with_location(listing).filter(col("partition").isNotNull())
    entries = explode(array_compact(array(manifest_entries())))
    return change_files.select(
        "table_folder", "partition", "file_path", entries.alias("entries")
    )


def current_manifests(listing: DataFrame) -> DataFrame:
    """Return each table's current manifest: table_folder, has_partitions, manifest_path, entries.

    The current manifest is the last valid one in the latest partition, falling back to the last
    valid one of the full load. Earlier partitions are ignored. If neither exists,
    `manifest_path` and `entries` are null.
    """
    table_files = (
        with_location(listing)
        .filter(~col("table_folder").endswith(CHANGE_FOLDER_SUFFIX))
        .withColumn("entries", manifest_entries())
    )
    valid_manifest = when(col("entries").isNotNull(), struct("file_path", "entries"))
    folders = table_files.groupBy("table_folder").agg(
        F.max(struct("partition", valid_manifest.alias("manifest"))).alias("last"),
        F.max(when(col("partition").isNull(), valid_manifest)).alias("full_load"),
    )
    current = coalesce("last.manifest", "full_load")
    return folders.select(
        "table_folder",
        col("last.partition").isNotNull().alias("has_partitions"),
        current.file_path.alias("manifest_path"),
        current.entries.alias("entries"),
    )


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Explode the given current manifests into one row per column entry."""
    entries = manifests.select(
        "table_folder", "manifest_path", explode("entries").alias("entry")
    )
    name = lower("entry.name")
    return entries.select(
        "table_folder",
        "manifest_path",
        name.alias("col_name"),
        formatted_name(name).alias("formatted_name"),
        col("entry.ordinal").alias("ordinal"),
        col("entry.primaryKeyPos").alias("primary_key_pos"),
        name.startswith(HEADER_PREFIX).alias("is_header"),
    )


@dataclass(frozen=True)
class Layout:
    """Metadata for one source table, derived from the landing zone.

    Attributes:
        entries: Lowercased name and ordinal of each column in the table's manifest.
        has_partitions: Whether any change partition has landed.
        is_from_changes: Whether the manifest belongs to a change file rather than the full load.
    """

    table_folder: str
    entries: tuple[tuple[str, int], ...] = ()
    has_partitions: bool = False
    is_from_changes: bool = False

    @property
    def columns(self) -> list[str]:
        """The normalized names of the manifest's columns."""
        return [normalize_name(name) for name, _ in self.entries]

    def source_ordinals(self) -> dict[str, int]:
        """Return each non-header column's ordinal. Raise `LayoutError` if there is no manifest."""
        if not self.entries:
            raise LayoutError(f"{self.table_folder} has no readable current manifest")
        return {
            name: pos
            for name, pos in self.entries
            if not name.startswith(HEADER_PREFIX)
        }

    def key(self, names: Sequence[str]) -> TableKey:
        """Resolve key column names case-insensitively. Raise `LayoutError` for unknown columns.

        A table without change partitions gets no ordinals, so its key changes are not tracked.
        """
        key_names = list(dict.fromkeys(name.lower() for name in names))
        if not key_names:
            raise LayoutError(f"no key is given for {self.table_folder}")
        missing = [name for name in key_names if name not in self.source_ordinals()]
        if missing:
            raise LayoutError(
                f"the manifest of {self.table_folder} lacks {', '.join(missing)}"
            )
        ordinals = dict.fromkeys(
            ordinal
            for name in key_names
            for col_name, ordinal in self.entries
            if col_name == name
        )
        columns = tuple(normalize_name(name) for name in key_names)
        return TableKey(columns, tuple(ordinals) if self.has_partitions else ())


def read_layouts(
    listing: DataFrame, table_folders: Collection[str]
) -> dict[str, Layout]:
    """Read the layouts of the given table folders in a single pass over a listing."""
    layouts = _collect_layouts(listing, col("table_folder").isin(*table_folders))
    return {folder: layouts.get(folder, Layout(folder)) for folder in table_folders}


def read_folder_layouts(
    spark: SparkSession, root: str, table_folders: Collection[str]
) -> dict[str, Layout]:
    """Read layouts from the files under `root`, skipping all but each table's latest partition."""
    latest_partitions = {}
    for folder in table_folders:
        change_folder = folder + CHANGE_FOLDER_SUFFIX
        if latest := files.find_last_folder(spark, f"{root}/{change_folder}"):
            latest_partitions[folder] = f"{change_folder}/{latest}"
    full_loads = [
        folder for folder in table_folders if files.exists(spark, f"{root}/{folder}")
    ]
    manifest_folders = [*latest_partitions.values(), *full_loads]
    if not manifest_folders:
        return {folder: Layout(folder) for folder in table_folders}
    layouts = read_layouts(
        read_manifest_files(spark, root, manifest_folders), table_folders
    )
    return {
        folder: replace(layout, has_partitions=folder in latest_partitions)
        for folder, layout in layouts.items()
    }


def read_layout(listing: DataFrame, table_name: str) -> Layout:
    """Read a landed table's layout by name, which must be unique across owners and sources."""
    matches_name = lower("table_folder").endswith(f".{table_name.lower()}")
    layouts = list(_collect_layouts(listing, matches_name).values())
    if len(layouts) > 1:
        raise LayoutError(f"several landed tables are named {table_name}")
    return layouts[0] if layouts else Layout(table_name)


def read_latest_change_layout(listing: DataFrame) -> Layout | None:
    """Read the layout from one table's latest valid change manifest, across all partitions."""
    latest = parse_change_manifests(listing).orderBy(desc("file_path")).first()
    return latest and Layout(
        latest.table_folder, get_column_ordinals(latest.entries), True, True
    )


def read_line_schema(
    listing: DataFrame,
    feed_format: FeedFormat = DEFAULT_FORMAT,
    stored_fields: Sequence[StructField] = (),
) -> StructType:
    """Build a schema for the listed data files by merging the columns of all their manifests.

    Each column gets the narrowest common type across the manifests and `stored_fields`. If there
    is none, or a type is unknown, it falls back to a string column that also accepts numbers and
    booleans.
    """
    entries = listing.select(inline(manifest_entries(_SIZED_ENTRIES_TYPE))).dropna(
        subset="name"
    )
    declared_types = defaultdict(list)
    for entry in sorted(
        entries.distinct().collect(), key=lambda e: (e.ordinal or 0, e.name)
    ):
        declared_types[normalize_name(entry.name)].append(
            _to_spark_type(entry, feed_format)
        )
    if not declared_types:
        raise LayoutError("the landed files have no readable manifest")

    schema = StructType()
    for name, types in declared_types.items():
        stored_types = [
            column.dataType for column in stored_fields if column.name == name
        ]
        dtype = (
            StringType()
            if None in types
            else narrowest_common_type(types + stored_types)
        )
        is_fallback = dtype == StringType() and set(types) != {dtype}
        schema.add(name, dtype, metadata=ANY_SCALAR_METADATA if is_fallback else None)
    return schema


def get_column_ordinals(entries: Sequence | None) -> tuple[tuple[str, int], ...]:
    """Return (lowercased name, ordinal) for each collected manifest entry that has both."""
    return tuple(
        (entry.name.lower(), entry.ordinal)
        for entry in entries or ()
        if entry is not None and entry.name is not None and entry.ordinal is not None
    )


def _to_spark_type(entry: Row, feed_format: FeedFormat) -> DataType | None:
    type_name = (entry.type or "").upper()
    scale = entry.scale or 0
    if type_name == "NUMERIC" and not entry.precision:
        return _UNSIZED_NUMERIC
    if (
        type_name == "NUMERIC"
        and 0 <= scale <= entry.precision <= MAX_DECIMAL_PRECISION
    ):
        return DecimalType(entry.precision, scale)
    dtype = _SPARK_TYPES.get(type_name)
    widen_to_long = isinstance(dtype, IntegralType) and not feed_format.sized_integers
    return LongType() if widen_to_long else dtype


def _collect_layouts(listing: DataFrame, condition: Column) -> dict[str, Layout]:
    """Collect one layout per folder that matches a condition on `table_folder`."""
    return {
        row.table_folder: Layout(
            row.table_folder,
            get_column_ordinals(row.entries),
            row.has_partitions,
            (row.manifest_path or "").startswith(
                row.table_folder + CHANGE_FOLDER_SUFFIX
            ),
        )
        for row in current_manifests(listing).filter(condition).collect()
    }
