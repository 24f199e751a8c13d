"""DuckDB SQL queries equivalent to the transformations in `batches`."""

from keyferry.plans.common_sql import (
    ACCOUNT,
    FEEDS,
    IS_HEX,
    IS_IMAGE,
    POLICY,
    RUN_TIME,
    watermark,
)

PENDING_BATCH_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS source_table,
           (SELECT max(data_entrada_silver_utc) FROM {name}_ods) AS watermark,
           count(*) AS batch_rows,
           count(*) FILTER (header__change_oper <> 'D') AS non_delete_rows,
           coalesce(max(length(ltrim(bits, '0'))) FILTER (header__change_oper <> 'D'), 0)::INTEGER
               AS widest_mask_bits,
           count(*) FILTER ({feed.changes_key}) AS key_changes
    FROM (SELECT *, CASE WHEN {IS_HEX} THEN unhex(header__change_mask)::BIT::VARCHAR END AS bits
          FROM {name}_changes)
    WHERE data_entrada_raw_utc >= {watermark(f"{name}_ods")}"""
    for name, feed in FEEDS.items()
)

SOFT_DROP_PREVIEW = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, column_name,
           CASE WHEN raw_values IS NULL THEN 'soft_drop'
                WHEN ods_values IS NULL THEN 'add' ELSE 'keep' END AS action,
           ods_values, raw_values
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}_ods)
          ON COLUMNS(*) INTO NAME column_name VALUE ods_values)
    FULL JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}_changes)
               ON COLUMNS(*) INTO NAME column_name VALUE raw_values) USING (column_name)
    WHERE column_name <> 'data_entrada_silver_utc'""" for name in FEEDS)

CHANGES_SINCE_WATERMARK = f"""
SELECT *, {RUN_TIME} AS data_entrada_silver_utc,
       data_entrada_raw_utc < {watermark("account_ods")} AS before_last_stamp
FROM account_changes
WHERE data_entrada_raw_utc >= {watermark("account_ods", "data_entrada_raw_utc")}
"""

LATEST_CHANGE_PER_KEY = f"""
SELECT * FROM account_changes WHERE {IS_IMAGE}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {ACCOUNT.rank("DESC NULLS LAST")}) = 1
"""

KEY_CHANGING_UPDATES = f"SELECT * FROM policy_changes WHERE {POLICY.changes_key}"

EARLIEST_BEFORE_IMAGES = f"WITH {ACCOUNT.reduction()} SELECT * FROM first_moves"

REMOVE_CHANGED_KEYS = f"""
WITH {ACCOUNT.reduction()}
SELECT 'before_image' AS result_set, * FROM moves
UNION ALL SELECT 'retained', * FROM retained
"""
