"""DuckDB reference queries for the `history` plans."""

from keyferry.plans.common_sql import (
    ACCOUNT,
    ACCOUNT_STEPS,
    IS_IMAGE,
    listed,
    change_time_sql,
)

_SEQUENCE_DESC = "header__change_seq DESC NULLS LAST"

HISTORY_VERSIONS = f"""
WITH {ACCOUNT_STEPS}
SELECT {listed(ACCOUNT.source)}, count(*) FILTER (is_live) OVER in_order AS version_no,
       header__change_seq, step_time AS valid_from, lead(step_time) OVER in_order AS valid_to,
       lead(header__change_oper) OVER in_order AS ended_by
FROM steps
WINDOW in_order AS (PARTITION BY account_id ORDER BY header__change_seq NULLS FIRST)
QUALIFY is_live
"""

STATE_AS_OF = f"""
WITH {ACCOUNT_STEPS}
SELECT {listed(ACCOUNT.source)}, header__change_seq, step_time AS change_time
FROM steps WHERE step_time <= TIMESTAMP '2024-03-15 12:00:00'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {_SEQUENCE_DESC}) = 1 AND is_live
"""

POLICY_CHANGES_WITH_ACCOUNT = f"""
WITH {ACCOUNT_STEPS},
policies AS (
    SELECT policy_id, header__change_seq, account_id, {change_time_sql("p")} AS change_time,
           row_number() OVER () AS row_no
    FROM policy_changes p WHERE {IS_IMAGE})
SELECT p.* EXCLUDE (row_no), coalesce(is_live, false) AS account_live,
       {listed(("branch_code", "status", "balance"), "if(is_live, s.{}, NULL) AS {}")}
FROM policies p LEFT JOIN steps s ON s.account_id = p.account_id AND step_time <= change_time
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY s.{_SEQUENCE_DESC}) = 1
"""

NET_CHANGES = f"""
WITH {ACCOUNT.steps("data_entrada_raw_utc >= TIMESTAMP '2024-03-22'")},
last_steps AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS step_count,
           NOT first_value(header__change_oper = 'I' OR {ACCOUNT.changes_key})
               OVER (PARTITION BY account_id ORDER BY header__change_seq) AS existed
    FROM steps QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {_SEQUENCE_DESC}) = 1)
SELECT {listed(ACCOUNT.source)},
       CASE WHEN existed AND is_live THEN 'U' WHEN is_live THEN 'I' ELSE 'D' END AS net_oper,
       header__change_seq, step_count
FROM last_steps WHERE existed OR is_live
"""

DAILY_CLOSING_TOTALS = f"""
WITH {ACCOUNT_STEPS},
days AS (SELECT DATE '2024-03-01' + range::INTEGER AS closing_date FROM range(28)),
closing AS (
    SELECT closing_date, status, balance FROM days JOIN steps ON step_time::DATE <= closing_date
    QUALIFY row_number() OVER (PARTITION BY closing_date, account_id ORDER BY {_SEQUENCE_DESC}) = 1
        AND is_live)
SELECT closing_date, status, count(*) AS accounts, coalesce(sum(balance), 0) AS balance_total
FROM closing GROUP BY ALL
"""

BRANCH_TOTALS_REFRESH = f"""
WITH shares AS (
    SELECT branch_code, balance, 1 AS sign FROM account_full_load
    UNION ALL
    SELECT branch_code, balance, if(header__change_oper IN ('I', 'U'), 1, -1)
    FROM account_changes
    WHERE header__change_seq IS NOT NULL AND header__change_oper IN ('I', 'U', 'B', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY header__change_seq, header__change_oper ORDER BY {ACCOUNT.first_delivery}) = 1)
SELECT branch_code, sum(sign)::BIGINT AS accounts, coalesce(sum(sign * balance), 0) AS balance_total
FROM shares GROUP BY branch_code
"""
