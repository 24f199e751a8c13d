"""DuckDB queries that compute the final results of `streams` over the full tables."""

from keyferry.plans.common_sql import (
    ACCOUNT,
    ACCOUNT_STEPS,
    FEEDS,
    IS_IMAGE,
    POLICY,
    listed,
    seconds_between,
    change_time_sql,
)
from keyferry.plans.landed_sql import PARSED_LINES

STREAM_ODS_UPDATE = f"""
WITH moves AS ({ACCOUNT.moves("account_changes")}),
leaders AS (
    SELECT * FROM account_changes WHERE {IS_IMAGE} AND account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY {ACCOUNT.rank("DESC NULLS LAST")}) = 1),
candidates AS (
    FROM leaders UNION ALL BY NAME FROM account_full_load ANTI JOIN leaders USING (account_id))
SELECT {listed(ACCOUNT.stored_columns)} FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM moves m
    WHERE m.account_id = c.account_id AND {change_time_sql("m")} >= {change_time_sql("c")}
      AND m.header__change_seq::HUGEINT > coalesce(c.header__change_seq::HUGEINT, 0))
"""

STREAM_BRANCH_TOTALS = f"""
WITH {ACCOUNT_STEPS},
last_steps AS (
    SELECT * FROM steps QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY header__change_seq DESC NULLS LAST) = 1)
SELECT branch_code, count(*) AS accounts, coalesce(sum(balance), 0) AS balance_total
FROM last_steps WHERE is_live GROUP BY branch_code
"""

STREAM_HISTORY_VERSIONS = f"""
WITH {POLICY.steps()},
turns AS (
    SELECT * FROM steps WINDOW in_order AS (PARTITION BY policy_id ORDER BY header__change_seq)
    QUALIFY (is_live AND lag(is_live) OVER in_order
             AND account_id IS NOT DISTINCT FROM lag(account_id) OVER in_order
             AND premium IS NOT DISTINCT FROM lag(premium) OVER in_order) IS NOT true)
SELECT policy_id, header__change_seq, account_id, premium, step_time AS valid_from,
       lead(step_time) OVER (PARTITION BY policy_id ORDER BY header__change_seq) AS valid_to
FROM turns QUALIFY is_live
"""

STREAM_LANDED_TO_RAW = f"""
WITH {PARSED_LINES}
SELECT file_path, count(*) FILTER (types_fit) AS accepted_lines,
       count(*) FILTER (NOT types_fit) AS quarantined_lines,
       min(header__change_seq) FILTER (types_fit) AS first_seq,
       max(header__change_seq) FILTER (types_fit) AS last_seq
FROM parsed_lines GROUP BY file_path
"""

STREAM_DEDUPE_DELIVERIES = """
SELECT DISTINCT * EXCLUDE (data_carga_utc, data_entrada_raw_utc) FROM account_changes
"""

STREAM_KEY_CHANGE_PAIRS = f"""
SELECT DISTINCT header__change_seq, b.policy_id AS old_policy_id, u.policy_id AS new_policy_id
FROM (FROM policy_changes WHERE {POLICY.changes_key}) u
JOIN (FROM policy_changes WHERE header__change_oper = 'B') b USING (header__change_seq)
WHERE b.policy_id IS NOT NULL AND u.policy_id IS NOT NULL
"""

STREAM_HOURLY_VOLUME = f"""
SELECT date_trunc('hour', {change_time_sql("c")}) AS hour_start,
       if(header__change_oper IN ('I', 'U', 'D', 'B'), header__change_oper, 'other') AS operation,
       count(*) AS row_count, max(data_entrada_raw_utc) AS last_arrival
FROM account_changes c GROUP BY ALL
"""

STREAM_FEED_STALLS = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, *,
           {seconds_between("stalled_at", "resumed_at")} AS silent_seconds
    FROM (SELECT lag(data_entrada_raw_utc) OVER (ORDER BY data_entrada_raw_utc) AS stalled_at,
                 data_entrada_raw_utc AS resumed_at
          FROM {name}_changes)
    WHERE resumed_at > stalled_at + INTERVAL 60 MINUTES""" for name in FEEDS)
