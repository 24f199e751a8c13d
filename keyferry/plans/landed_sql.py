"""DuckDB reference queries for the `landed` plans."""

from keyferry.plans.common_sql import (
    CURRENT_MANIFESTS,
    MANIFESTS,
    listed,
    marks,
    parse_timestamp_sql,
)

_INTEGER_COLUMNS = ("card_id", "credit_limit")
_STRING_COLUMNS = (
    "header__change_seq",
    "header__change_oper",
    "header__change_mask",
    "legacy_ref",
    "holder_name",
    "tier",
)

# CTEs ending in parsed_lines: typed columns, plus validity flags for integer, timestamp and string values.
PARSED_LINES = f"""
objects AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT'
                   ELSE false END AS is_object
    FROM landed_lines),
fields AS (
    SELECT line_id, regexp_replace(lower(field.key), '[^a-z0-9]', '_', 'g') AS name,
           field.type AS kind, field.value ->> '$' AS text
    FROM objects, json_each(if(is_object, line_text, '{{}}')) AS field
    WHERE field.type <> 'NULL'),
typed_fields AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS number,
              {parse_timestamp_sql("text")} AS moment
    FROM fields),
parsed_lines AS (
    SELECT line_id, file_path, line_text,
           {listed(_STRING_COLUMNS, "any_value(text) FILTER (name = '{}') AS {}")},
           {listed(_INTEGER_COLUMNS, "any_value(number) FILTER (name = '{}') AS {}")},
           any_value(moment) FILTER (name = 'header__timestamp') AS header__timestamp,
           is_object AND count(*) FILTER (
               name IN {_INTEGER_COLUMNS} AND number IS NULL
               OR name = 'header__timestamp' AND moment IS NULL) = 0 AS types_fit,
           count(*) FILTER (name IN {_STRING_COLUMNS} AND kind <> 'VARCHAR') = 0 AS texts_fit
    FROM objects LEFT JOIN typed_fields USING (line_id)
    GROUP BY line_id, file_path, line_text, is_object)"""

_RAW_COLUMNS = (
    "header__change_seq",
    "header__change_oper",
    "header__change_mask",
    "header__timestamp",
    "card_id",
    "legacy_ref",
    "holder_name",
    "credit_limit",
    "tier",
)

LANDED_TO_RAW = f"""
WITH {PARSED_LINES}
SELECT line_id, {listed(_RAW_COLUMNS, "CASE WHEN types_fit AND texts_fit THEN {} END AS {}")},
       modified_at AS data_carga_utc,
       CASE WHEN NOT (types_fit AND texts_fit) THEN line_text END AS _corrupt_record
FROM parsed_lines LEFT JOIN landed_files USING (file_path)
"""

LANDED_KEY_CHANGES = f"""
WITH {MANIFESTS}, {PARSED_LINES},
file_manifests AS (
    SELECT file_path, max(manifest_path) AS manifest_path
    FROM (SELECT DISTINCT file_path FROM landed_lines)
    JOIN manifests ON day IS NOT NULL AND starts_with(file_path, table_folder || '__ct/')
                  AND manifest_path < file_path
    GROUP BY file_path),
key_ordinals AS (
    SELECT manifest_path, min(ordinal) AS key_ordinal
    FROM manifest_entries WHERE col_name = 'card_id' GROUP BY manifest_path)
SELECT line_id, header__change_seq, card_id, key_ordinal, manifest_path
FROM parsed_lines JOIN file_manifests USING (file_path) JOIN key_ordinals USING (manifest_path)
WHERE header__change_oper = 'U' AND {marks("key_ordinal")}
"""

JOB_KEY_ORDINALS = f"""
WITH {CURRENT_MANIFESTS},
jobs AS (
    SELECT job_id, manifest_path, list_filter(
        list_transform(string_split(lower(key_list), ','), lambda name: trim(name, ' ')),
        lambda name: name <> '') AS names
    FROM table_jobs LEFT JOIN current_manifests ON table_folder =
        concat_ws('/', 'landed', lower(produto), lower(banco), owner_name || '.' || table_name)),
matches AS (
    SELECT *, coalesce(list_contains(names, col_name), false) AS is_listed
    FROM jobs LEFT JOIN manifest_entries USING (manifest_path)),
resolved AS (
    SELECT job_id, manifest_path,
           coalesce(list_sort(list_distinct(list(ordinal) FILTER (is_listed))), []) AS ordinals,
           list_has_all(list(col_name), names) AS all_known,
           bool_and(is_listed = coalesce(primary_key_pos > 0, false)) AS is_source_key
    FROM matches GROUP BY job_id, manifest_path, names)
SELECT job_id,
       if(manifest_path IS NULL, NULL, coalesce(array_to_string(ordinals, ','), ''))
           AS key_ordinals,
       if(manifest_path IS NULL, NULL, hex(coalesce(list_sum(
           list_transform(ordinals, lambda ordinal: 1::HUGEINT << (ordinal - 1))), 0))) AS key_mask,
       CASE WHEN manifest_path IS NULL THEN 'no_manifest' WHEN NOT all_known THEN 'unknown_key'
            WHEN NOT is_source_key THEN 'not_source_key' ELSE 'ok' END AS verdict
FROM resolved
"""

SCHEMA_DRIFT_HISTORY = f"""
WITH {MANIFESTS},
successions AS (
    SELECT manifest_path AS later_path,
           lag(manifest_path) OVER (PARTITION BY table_folder ORDER BY manifest_path)
               AS earlier_path
    FROM manifests WHERE day IS NOT NULL QUALIFY earlier_path IS NOT NULL),
named AS (
    SELECT * FROM manifest_entries WHERE col_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY manifest_path, col_name
        ORDER BY ordinal NULLS LAST, col_type NULLS FIRST) = 1),
before AS (SELECT * FROM successions JOIN named ON manifest_path = earlier_path),
after AS (SELECT * FROM successions JOIN named ON manifest_path = later_path)
SELECT later_path AS manifest_path, col_name,
       CASE WHEN b.manifest_path IS NULL THEN 'added' WHEN a.manifest_path IS NULL THEN 'dropped'
            WHEN b.col_type IS DISTINCT FROM a.col_type THEN 'retyped'
            WHEN b.ordinal IS DISTINCT FROM a.ordinal THEN 'shifted' END AS drift,
       b.ordinal AS old_ordinal, b.col_type AS old_type,
       a.ordinal AS new_ordinal, a.col_type AS new_type
FROM before b FULL JOIN after a USING (later_path, col_name)
WHERE drift IS NOT NULL
"""
