"""DuckDB reference queries for the `audits` plans."""

from keyferry.plans.common_sql import (
    ACCOUNT,
    CURRENT_MANIFESTS,
    HEADER_COLUMNS,
    IS_HEX,
    IS_IMAGE,
    STOCK,
    listed,
    marks,
    seconds_between,
    change_time_sql,
)

VALIDATE_CHANGES = f"""
SELECT *, concat_ws(',',
    if(header__change_oper IN ('I', 'U', 'D', 'B'), NULL, 'bad_oper'),
    if(account_id IS NULL, 'null_key', NULL),
    if(regexp_full_match(header__change_seq, '[0-9]{{35}}'), NULL, 'bad_sequence'),
    if(header__change_oper = 'U' AND {IS_HEX} IS NOT true, 'bad_mask', NULL)) AS problems
FROM account_changes WHERE problems <> ''
"""

DEDUPE_DELIVERIES = f"""
SELECT *, count(*) OVER same_change AS deliveries,
          max(data_entrada_raw_utc) OVER same_change AS last_arrival
FROM stock_changes
WINDOW same_change AS (PARTITION BY {listed((*HEADER_COLUMNS, *STOCK.source))})
QUALIFY row_number() OVER (same_change ORDER BY data_entrada_raw_utc, data_carga_utc) = 1
"""

UNPAIRED_IMAGES = f"""
SELECT header__change_seq, if(min(header__change_oper) = 'U', 'B', 'U') AS missing_oper,
       count(*) AS stored_rows, min(policy_id) AS policy_id,
       min(data_entrada_raw_utc) AS first_arrival, bool_or({marks(69)}) AS marks_key
FROM policy_changes WHERE header__change_seq IS NOT NULL AND header__change_oper IN ('U', 'B')
GROUP BY header__change_seq HAVING count(DISTINCT header__change_oper) = 1
"""

OPERATION_ORDER_AUDIT = f"""
WITH steps AS (
    SELECT account_id, header__change_seq,
           CASE WHEN bool_or(header__change_oper = 'I' OR {ACCOUNT.changes_key}) THEN 'open'
                WHEN bool_or(header__change_oper = 'U') THEN 'change' ELSE 'close' END AS step_kind
    FROM (FROM account_changes WHERE {IS_IMAGE} UNION ALL {ACCOUNT.moves("account_changes")})
    WHERE account_id IS NOT NULL AND header__change_seq IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT *, lag(header__change_seq) OVER in_order AS previous_seq,
           coalesce(lag(step_kind) OVER in_order <> 'close',
                    account_id IN (SELECT account_id FROM account_full_load)) AS was_live
    FROM steps WINDOW in_order AS (PARTITION BY account_id ORDER BY header__change_seq))
SELECT account_id, header__change_seq, step_kind,
       if(was_live, 'already_live', 'not_live') AS finding, previous_seq
FROM placed WHERE was_live = (step_kind = 'open')
"""

LATE_CHANGES = f"""
WITH arrivals AS (
    SELECT account_id, header__change_seq, min(data_entrada_raw_utc) AS first_arrival
    FROM account_changes WHERE {IS_IMAGE} GROUP BY ALL)
SELECT a.*, min(n.first_arrival) AS overtaken_at,
       {seconds_between("overtaken_at", "a.first_arrival")} AS late_seconds
FROM arrivals a JOIN arrivals n
  ON n.account_id = a.account_id AND n.header__change_seq > a.header__change_seq
 AND n.first_arrival < a.first_arrival
GROUP BY a.account_id, a.header__change_seq, a.first_arrival
"""

_COLUMN_VALUES = " UNION ALL ".join(
    f"""
    SELECT header__change_seq, '{name}' AS column_name, u.account_id, {change_time_sql("u")} AS change_time,
           b.{name}::VARCHAR AS old_value, u.{name}::VARCHAR AS new_value,
           b.header__change_oper IS NOT NULL AS has_before, is_marked
    FROM (SELECT *, {marks(ordinal)} AS is_marked FROM halves
          WHERE header__change_oper = 'U' AND {IS_HEX}) u
    LEFT JOIN (FROM halves WHERE header__change_oper = 'B') b USING (header__change_seq)"""
    for ordinal, name in enumerate(ACCOUNT.source, start=5)
)
_COMPARED_COLUMNS = f"""
halves AS (
    SELECT * FROM account_changes WHERE header__change_seq IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY header__change_seq, header__change_oper
        ORDER BY {ACCOUNT.first_delivery}) = 1),
compared AS ({_COLUMN_VALUES})"""

COLUMN_CHANGE_LOG = f"""
WITH {_COMPARED_COLUMNS}
SELECT * EXCLUDE (is_marked) FROM compared WHERE is_marked
"""

MASK_AUDIT = f"""
WITH {_COMPARED_COLUMNS}
SELECT header__change_seq, column_name, account_id,
       if(is_marked, 'marked_unchanged', 'unmarked_change') AS finding
FROM compared WHERE has_before AND is_marked <> (old_value IS DISTINCT FROM new_value)
"""

DECODE_CHANGE_MASKS = f"""
WITH masks AS (
    SELECT header__change_mask, count(*) AS row_count, {IS_HEX} AS is_hex
    FROM policy_changes WHERE header__change_mask IS NOT NULL GROUP BY header__change_mask),
bits AS (
    SELECT header__change_mask, sum(1::HUGEINT << (ordinal - 1))::VARCHAR AS number,
           string_agg(ordinal, ',' ORDER BY ordinal) AS marked
    FROM (SELECT *, unnest(generate_series(1, 4 * length(header__change_mask))) AS ordinal
          FROM masks)
    WHERE {marks("ordinal")} GROUP BY header__change_mask)
SELECT masks.*, if(is_hex, coalesce(number, '0'), NULL) AS mask_value,
       if(is_hex, coalesce(marked, ''), NULL) AS ordinals
FROM masks LEFT JOIN bits USING (header__change_mask)
"""

COLUMN_CHANGE_COUNTS = f"""
WITH {CURRENT_MANIFESTS}
SELECT col_name AS column_name, ordinal, count(DISTINCT header__change_seq) AS updates,
       count(DISTINCT header__change_seq)
           FILTER (regexp_full_match(header__change_mask, '0*[1248]0*')) AS sole_updates
FROM current_manifests JOIN manifest_entries USING (manifest_path)
LEFT JOIN policy_changes ON header__change_oper = 'U' AND {marks("ordinal")}
WHERE table_folder LIKE '%.POLICY' AND NOT starts_with(col_name, 'header__')
GROUP BY col_name, ordinal
"""
