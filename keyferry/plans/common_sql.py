"""Shared SQL fragments for the plans' DuckDB reference queries.

The queries implement the rules literally, with correlated subqueries and windows over all rows of
a key. They would not scale, but share no logic with the operators, so they are an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

HEADER_COLUMNS = (
    "header__change_seq",
    "header__change_oper",
    "header__change_mask",
    "header__timestamp",
)
DELIVERY_COLUMNS = ("data_carga_utc", "data_entrada_raw_utc")

IS_IMAGE = "header__change_oper IN ('I', 'U', 'D')"
IS_HEX = "regexp_full_match(header__change_mask, '[0-9A-Fa-f]+')"
RUN_TIME = "TIMESTAMP '2024-04-01'"


def listed(columns: Sequence[str], template: str = "{}", separator: str = ", ") -> str:
    """Render the template for each column and join the results with the separator."""
    return separator.join(template.replace("{}", name) for name in columns)


def change_time_sql(alias: str) -> str:
    """Return SQL for a row's commit time, falling back to its load time."""
    return f"coalesce({alias}.header__timestamp, {alias}.data_carga_utc)"


def marks(ordinal: int | str) -> str:
    """Return a predicate checking that the change mask is valid hex with the ordinal's bit set."""
    hex_digit = (
        f"substr(reverse(upper(header__change_mask)), ({ordinal} - 1) // 4 + 1, 1)"
    )
    nibble = f"(strpos('0123456789ABCDEF', {hex_digit}) - 1)"
    return f"coalesce({IS_HEX} AND ({nibble} >> (({ordinal} - 1) % 4)) & 1 = 1, false)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a full microsecond-precision timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}"
    is_well_formed = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({expr} AS TIMESTAMP) END"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds elapsed from start to end, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


def watermark(ods_table: str, column: str = "data_entrada_silver_utc") -> str:
    """Return SQL for the table's high watermark, or negative infinity if it has none."""
    return f"coalesce((SELECT max({column}) FROM {ods_table}), TIMESTAMP '-infinity')"


@dataclass(frozen=True)
class Feed:
    """Column metadata and SQL builders for a CDC change table."""

    table: str
    keys: tuple[str, ...]
    ordinals: tuple[int, ...]
    source: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns in change table order."""
        return (*HEADER_COLUMNS, *self.source, *DELIVERY_COLUMNS)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """The change table's columns in current-state table order."""
        return (*self.source, *HEADER_COLUMNS, *DELIVERY_COLUMNS)

    @property
    def changes_key(self) -> str:
        """Predicate matching updates whose change mask flags a key column."""
        return f"(header__change_oper = 'U' AND ({' OR '.join(map(marks, self.ordinals))}))"

    def same_key(self, left: str, right: str) -> str:
        """Return an equi-join condition on all key columns of two table aliases."""
        return listed(self.keys, f"{left}.{{}} = {right}.{{}}", " AND ")

    def rank(self, direction: str) -> str:
        """Return an ORDER BY list of commit time and sequence, with all columns as tiebreakers."""
        sort_columns = ("header__timestamp", "header__change_seq", *self.columns)
        return listed(sort_columns, f"{{}} {direction}")

    @property
    def first_delivery(self) -> str:
        """ORDER BY list that sorts the earliest delivery of a change first."""
        return listed(("data_entrada_raw_utc", *self.columns), "{} ASC NULLS FIRST")

    def moves(self, batch_table: str) -> str:
        """Return a query for the before-images of a batch's key-changing updates."""
        return f"""
        SELECT * FROM {batch_table}
        WHERE header__change_oper = 'B' AND header__change_seq IN (
            SELECT header__change_seq FROM {batch_table} WHERE {self.changes_key})"""

    def reduction(self, condition: str = "true") -> str:
        """Return the batch reduction CTEs: batch, moves, retained, finals and first_moves."""
        partition_by = f"PARTITION BY {listed(self.keys)}"
        return f"""
        batch AS (SELECT * FROM {self.table} WHERE {condition}),
        moves AS ({self.moves("batch")}),
        retained AS (
            SELECT c.* FROM batch c ANTI JOIN moves m
            ON {self.same_key("m", "c")} AND {change_time_sql("m")} >= {change_time_sql("c")}
               AND m.header__change_seq::HUGEINT > coalesce(c.header__change_seq::HUGEINT, 0)),
        finals AS (
            SELECT * FROM retained WHERE {IS_IMAGE}
            QUALIFY row_number() OVER ({partition_by} ORDER BY {self.rank("DESC NULLS LAST")}) = 1),
        first_moves AS (
            SELECT * FROM moves
            QUALIFY row_number() OVER ({partition_by} ORDER BY {self.rank("ASC NULLS FIRST")}) = 1)"""

    def application(self, ods_table: str, condition: str) -> str:
        """Extend `reduction` with merge CTEs: judged, remaining, untouched, updated, inserted."""
        is_newer = f"{self.same_key('f', 'o')} AND {change_time_sql('o')} < {change_time_sql('f')}"
        return f"""{self.reduction(condition)},
        judged AS (
            SELECT *, EXISTS (SELECT 1 FROM first_moves f WHERE {is_newer}) AS is_deleted,
                      EXISTS (SELECT 1 FROM finals f WHERE {is_newer}) AS is_replaced
            FROM {ods_table} o),
        remaining AS (SELECT * FROM judged WHERE NOT is_deleted),
        untouched AS (
            SELECT * EXCLUDE (is_deleted, is_replaced) FROM remaining WHERE NOT is_replaced),
        updated AS (SELECT f.* FROM remaining o JOIN finals f ON {is_newer}),
        inserted AS (
            SELECT * FROM finals f
            WHERE NOT EXISTS (SELECT 1 FROM remaining o WHERE {self.same_key("f", "o")}))"""

    def applied(
        self, ods_table: str, condition: str = "true", run_time: str = RUN_TIME
    ) -> str:
        """Return a query for the ODS table after merging the changes that match the condition."""
        return f"""
        WITH {self.application(ods_table, condition)}
        SELECT {listed(self.stored_columns)}, data_entrada_silver_utc FROM untouched
        UNION ALL SELECT {listed(self.stored_columns)}, {run_time} FROM updated
        UNION ALL SELECT {listed(self.stored_columns)}, {run_time} FROM inserted"""

    def steps(self, condition: str = "true", full_load: str | None = None) -> str:
        """Return CTEs ending in `steps`, the deduplicated events with `step_time` and `is_live`."""
        dedup_keys = (*self.keys, "header__change_seq")
        full_load_union = (
            f"UNION ALL BY NAME SELECT * FROM {full_load}" if full_load else ""
        )
        return f"""
        batch AS (SELECT * FROM {self.table} WHERE {condition}),
        candidates AS (SELECT * FROM batch WHERE {IS_IMAGE} UNION ALL {self.moves("batch")}),
        change_steps AS (
            SELECT * FROM candidates WHERE {listed(dedup_keys, "{} IS NOT NULL", " AND ")}
            QUALIFY row_number() OVER (
                PARTITION BY {listed(dedup_keys)}
                ORDER BY header__change_oper = 'B', {self.first_delivery}) = 1),
        steps AS (
            SELECT *, {change_time_sql("s")} AS step_time,
                      coalesce(header__change_oper IN ('I', 'U'), true) AS is_live
            FROM (SELECT * FROM change_steps {full_load_union}) s)"""


ACCOUNT_VALUE_COLUMNS = ("branch_code", "holder_name", "status", "balance", "notes")
ACCOUNT = Feed(
    "account_changes", ("account_id",), (5,), ("account_id", *ACCOUNT_VALUE_COLUMNS)
)
STOCK = Feed(
    f"(SELECT * REPLACE ({parse_timestamp_sql('header__timestamp')} AS header__timestamp)"
    " FROM stock_changes)",
    ("depot_code", "sku_id"),
    (5, 6),
    ("depot_code", "sku_id", "quantity", "unit_cost", "expires_on"),
)
POLICY = Feed(
    "policy_changes",
    ("policy_id",),
    (69,),
    (
        "policy_id",
        "account_id",
        "premium",
        *(f"cover_{number:02d}" for number in range(1, 63)),
    ),
)
FEEDS = {"account": ACCOUNT, "stock": STOCK, "policy": POLICY}

ACCOUNT_STEPS = ACCOUNT.steps(full_load="account_full_load")

MANIFESTS = r"""
located AS (
    SELECT *, nullif(regexp_extract(file_path, '__ct/([^/._][^/]*)/[^/]*$', 1), '') AS day,
              regexp_extract(file_path, '^(.*?)(__ct/[^/._][^/]*)?/[^/]*$', 1) AS table_folder
    FROM landed_files),
documents_read AS (
    SELECT table_folder, day, file_path AS manifest_path,
           CASE WHEN json_valid(manifest_json)
                THEN json_extract(manifest_json, '$.dataInfo.columns[*]') END AS entries
    FROM located WHERE file_path LIKE '%.dfm'),
manifests AS (SELECT * FROM documents_read WHERE len(entries) > 0),
manifest_entries AS (
    SELECT manifest_path, lower(entry ->> 'name') AS col_name, entry ->> 'type' AS col_type,
           (entry ->> 'ordinal')::BIGINT AS ordinal,
           (entry ->> 'primaryKeyPos')::BIGINT AS primary_key_pos
    FROM (SELECT manifest_path, unnest(entries) AS entry FROM manifests))"""

CURRENT_MANIFESTS = f"""{MANIFESTS},
current_manifests AS (
    SELECT table_folder, coalesce(
        max(manifest_path) FILTER (day = last_day), max(manifest_path) FILTER (day IS NULL)
    ) AS manifest_path
    FROM manifests JOIN (SELECT table_folder, max(day) AS last_day FROM located GROUP BY ALL)
        USING (table_folder)
    GROUP BY table_folder)"""
