"""DuckDB reference queries for the `repairs` plans."""

from keyferry.plans.common_sql import (
    ACCOUNT,
    ACCOUNT_VALUE_COLUMNS,
    DELIVERY_COLUMNS,
    HEADER_COLUMNS,
    IS_IMAGE,
    listed,
    change_time_sql,
    watermark,
)

_APPLIED = f"data_entrada_raw_utc < {watermark('account_ods')}"
_LIVE_ROWS = (
    "(SELECT * FROM account_ods WHERE header__change_oper IS DISTINCT FROM 'D')"
)
_CUT_OFF = "TIMESTAMP '2024-03-15'"


def _order_by_latest(source_columns: tuple[str, ...]) -> str:
    tiebreakers = (
        "header__change_seq",
        *source_columns,
        *HEADER_COLUMNS,
        *DELIVERY_COLUMNS,
        "data_entrada_silver_utc",
    )
    return listed((change_time_sql("o"), *tiebreakers), "{} DESC NULLS LAST")


_DIFFERING_BITS = " + ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, {0x20 << index}, 0)"
    for index, name in enumerate(ACCOUNT_VALUE_COLUMNS)
)

FULL_LOAD_DIFF = f"""
WITH changed AS (
    SELECT account_id, printf('%04X', {_DIFFERING_BITS}) AS mask
    FROM account_full_load o JOIN account_extract n USING (account_id) WHERE mask <> '0000')
SELECT 'I' AS header__change_oper, '03F0' AS header__change_mask, {listed(ACCOUNT.source)}
FROM account_extract ANTI JOIN account_full_load USING (account_id)
UNION ALL SELECT 'D', '0010', {listed(ACCOUNT.source)}
FROM account_full_load ANTI JOIN account_extract USING (account_id)
UNION ALL SELECT 'B', mask, {listed(ACCOUNT.source)}
FROM account_full_load JOIN changed USING (account_id)
UNION ALL SELECT 'U', mask, {listed(ACCOUNT.source)}
FROM account_extract JOIN changed USING (account_id)
"""

RECONCILE_ROWS = f"""
WITH compared AS (
    SELECT account_id, count(o.data_carga_utc) AS live_rows, count(e.account_id) AS source_rows,
           max(concat_ws(
               ',', {listed(ACCOUNT_VALUE_COLUMNS, "if(o.{} IS DISTINCT FROM e.{}, '{}', NULL)")}
           )) AS differing
    FROM {_LIVE_ROWS} o FULL JOIN account_extract e USING (account_id) GROUP BY account_id)
SELECT account_id,
       CASE WHEN source_rows = 0 THEN 'extra' WHEN live_rows = 0 THEN 'missing'
            WHEN live_rows > 1 THEN 'repeated' WHEN differing <> '' THEN 'different' END AS finding,
       live_rows, if(finding = 'different', differing, NULL) AS differing_columns
FROM compared WHERE finding IS NOT NULL
"""

RECONCILE_TOTALS = f"""
WITH sides AS (
    SELECT branch_code, balance, true AS in_source FROM account_extract
    UNION ALL SELECT branch_code, balance, false FROM {_LIVE_ROWS})
SELECT if(grouping(branch_code) = 1, 'all', 'branch') AS scope, branch_code,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS ods_rows,
       coalesce(sum(balance) FILTER (in_source), 0) AS source_balance,
       coalesce(sum(balance) FILTER (NOT in_source), 0) AS ods_balance,
       source_rows = ods_rows AND source_balance = ods_balance AS agrees
FROM sides GROUP BY ROLLUP (branch_code)
"""

MISSED_CHANGES = f"""
WITH {ACCOUNT.reduction(_APPLIED)},
stored_times AS (
    SELECT account_id, max({change_time_sql("o")}) AS ods_time FROM account_ods o GROUP BY account_id)
SELECT account_id, if(ods_time IS NULL, 'absent', 'outdated') AS finding,
       header__change_seq, header__change_oper, {change_time_sql("f")} AS change_time, ods_time
FROM finals f LEFT JOIN stored_times USING (account_id)
WHERE account_id IS NOT NULL AND (ods_time IS NULL OR ods_time < change_time)
"""

STALE_KEY_ROWS = f"""
WITH {ACCOUNT.reduction(_APPLIED)},
last_moves AS (SELECT account_id, max({change_time_sql("m")}) AS moved_at FROM moves m GROUP BY account_id)
SELECT account_id, count(*) AS stale_rows, max({change_time_sql("o")}) AS row_time, moved_at
FROM account_ods o JOIN last_moves USING (account_id)
WHERE {change_time_sql("o")} < moved_at GROUP BY account_id, moved_at
"""

ODS_RESYNC_FROM_EXTRACT = f"""
WITH newest AS (
    SELECT * FROM account_ods o WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY {_order_by_latest(ACCOUNT.source)}) = 1),
actions AS (
    SELECT account_id, CASE
        WHEN {change_time_sql("o")} > (SELECT max(data_carga_utc) FROM account_extract) THEN 'kept'
        WHEN header__change_oper = 'D' AND e.account_id IS NULL THEN 'kept'
        WHEN header__change_oper IS DISTINCT FROM 'D'
             AND {listed(ACCOUNT.source, "o.{} IS NOT DISTINCT FROM e.{}", " AND ")} THEN 'kept'
        WHEN e.account_id IS NOT NULL THEN 'loaded' ELSE 'tombstoned' END AS action
    FROM newest o FULL JOIN account_extract e USING (account_id)),
last_run AS (SELECT max(data_entrada_silver_utc) FROM account_ods)
SELECT * FROM newest JOIN actions USING (account_id) WHERE action = 'kept'
UNION ALL BY NAME
SELECT *, (FROM last_run) AS data_entrada_silver_utc
FROM account_extract JOIN actions USING (account_id) WHERE action = 'loaded'
UNION ALL BY NAME
SELECT * REPLACE ('D' AS header__change_oper, (FROM last_run) AS data_entrada_silver_utc)
FROM newest JOIN actions USING (account_id) WHERE action = 'tombstoned'
"""

ODS_REPAIR_DUPLICATES = f"""
SELECT *, count(*) OVER (PARTITION BY depot_code, sku_id) - 1 AS removed_rows
FROM stock_ods o WHERE depot_code IS NOT NULL AND sku_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY depot_code, sku_id
    ORDER BY {_order_by_latest(("quantity", "unit_cost", "bin_label"))}) = 1
"""

PURGE_TOMBSTONES = f"""
WITH expired AS (
    SELECT * FROM account_ods t WHERE header__change_oper = 'D' AND {change_time_sql("t")} < {_CUT_OFF})
SELECT * FROM (FROM account_ods EXCEPT ALL FROM expired) o
WHERE NOT EXISTS (
    SELECT 1 FROM expired t WHERE t.account_id = o.account_id AND {change_time_sql("o")} < {change_time_sql("t")})
"""

RAW_LOG_COMPACTION = f"""
WITH {ACCOUNT.reduction(f"data_entrada_raw_utc < {_CUT_OFF}")}
SELECT * FROM finals
UNION ALL SELECT * FROM account_changes WHERE data_entrada_raw_utc >= {_CUT_OFF}
"""

ORPHAN_REFERENCES = f"""
WITH steps AS (
    SELECT * FROM account_changes WHERE {IS_IMAGE} UNION ALL {ACCOUNT.moves("account_changes")}),
last_steps AS (
    SELECT account_id, header__change_seq AS last_seq, list(header__change_oper) AS operations
    FROM steps s
    WHERE header__change_seq = (
        SELECT max(header__change_seq) FROM steps WHERE account_id = s.account_id)
    GROUP BY ALL)
SELECT account_id,
       CASE WHEN last_seq IS NULL THEN 'unknown'
            WHEN list_has_any(operations, ['I', 'U']) THEN 'not_applied'
            WHEN list_contains(operations, 'D') THEN 'deleted'
            ELSE 'key_changed' END AS cause,
       last_seq, count(*) AS policy_rows, sum(coalesce(premium, 0)) AS premium_total
FROM policy_ods p LEFT JOIN last_steps USING (account_id)
WHERE header__change_oper IS DISTINCT FROM 'D' AND account_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM account_ods a
    WHERE a.account_id = p.account_id AND a.header__change_oper IS DISTINCT FROM 'D')
GROUP BY ALL
"""
