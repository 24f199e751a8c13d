"""DuckDB queries that compute the results of `updates`."""

from keyferry.plans.common_sql import (
    ACCOUNT,
    IS_IMAGE,
    POLICY,
    RUN_TIME,
    STOCK,
    Feed,
    listed,
    watermark,
)

_PENDING = f"data_entrada_raw_utc >= {watermark('account_ods')}"
_STORED_COLUMNS = listed(ACCOUNT.stored_columns)

ODS_UPDATE = ACCOUNT.applied("account_ods", _PENDING)

ODS_UPDATE_RESTART = ODS_UPDATE

ODS_UPDATE_PLAIN_UPSERT = ACCOUNT.applied("account_ods", f"{_PENDING} AND {IS_IMAGE}")

ODS_REPLAY_HISTORY = ACCOUNT.applied("account_ods")

ODS_UPDATE_WIDE_TABLE = POLICY.applied(
    "policy_ods", f"data_entrada_raw_utc >= {watermark('policy_ods')}"
)

_BY_ARRIVAL = ACCOUNT.applied(
    "account_ods",
    f"data_entrada_raw_utc >= {watermark('account_ods', 'data_entrada_raw_utc')}",
)
ODS_UPDATE_BY_ARRIVAL = f"""
SELECT * FROM ({_BY_ARRIVAL}) WHERE account_id IS NOT NULL
UNION ALL SELECT * FROM account_ods WHERE account_id IS NULL
"""


class _FeedWithoutMasks(Feed):
    def moves(self, batch: str) -> str:
        return f"""
        SELECT * FROM {batch} WHERE header__change_seq IS NOT NULL
        WINDOW halves AS (PARTITION BY header__change_seq)
        QUALIFY header__change_oper = 'B'
            AND min(account_id) FILTER (header__change_oper = 'B') OVER halves
             <> min(account_id) FILTER (header__change_oper = 'U') OVER halves"""


ODS_UPDATE_COMPARE_KEYS = _FeedWithoutMasks(**vars(ACCOUNT)).applied(
    "account_ods", _PENDING
)

_STOCK_UPDATED = STOCK.applied(
    "(SELECT *, NULL::DATE AS expires_on FROM stock_ods)",
    f"data_entrada_raw_utc >= {watermark('stock_ods')}",
)
_STOCK_BATCH = (
    f"FROM stock_changes WHERE data_entrada_raw_utc >= {watermark('stock_ods')}"
)
ODS_UPDATE_COMPOSITE_KEY = f"""
SELECT depot_code, sku_id, quantity, unit_cost, NULL::VARCHAR AS bin_label,
       * EXCLUDE (depot_code, sku_id, quantity, unit_cost)
FROM ({_STOCK_UPDATED}) WHERE EXISTS ({_STOCK_BATCH})
UNION ALL BY NAME
SELECT * FROM stock_ods WHERE NOT EXISTS ({_STOCK_BATCH})
"""

ODS_FOLLOW_LAYOUT = """
SELECT depot_code, sku_id, quantity::BIGINT AS quantity, unit_cost, NULL::VARCHAR AS bin_label,
       NULL::DATE AS expires_on, * EXCLUDE (depot_code, sku_id, quantity, unit_cost, bin_label)
FROM stock_ods
"""

ODS_FIRST_LOAD = ACCOUNT.applied(
    f"""(SELECT *, {RUN_TIME} AS data_entrada_silver_utc FROM account_full_load
         UNION ALL BY NAME SELECT * FROM account_changes WHERE false)"""
)

ODS_CHANGE_FEED = f"""
WITH {ACCOUNT.application("account_ods", _PENDING)}
SELECT if(is_deleted, 'delete', 'update_before') AS change_type, {_STORED_COLUMNS}, data_entrada_silver_utc
FROM judged WHERE is_deleted OR is_replaced
UNION ALL SELECT 'update_after', {_STORED_COLUMNS}, {RUN_TIME} FROM updated
UNION ALL SELECT 'insert', {_STORED_COLUMNS}, {RUN_TIME} FROM inserted
"""

ODS_UPDATE_DRY_RUN = f"""
WITH {ACCOUNT.application("account_ods", _PENDING)},
sizes AS (
    SELECT (SELECT count(*) FROM batch) AS batch_rows,
           (SELECT count(*) FROM batch WHERE {IS_IMAGE}) AS images,
           (SELECT count(*) FROM retained WHERE {IS_IMAGE}) AS retained_images,
           (SELECT count(*) FROM finals) AS final_images,
           (SELECT count(*) FROM inserted) AS inserts,
           (SELECT count(DISTINCT account_id) FROM updated) AS updates)
SELECT 'ignored' AS outcome, batch_rows - images AS row_count FROM sizes
UNION ALL SELECT 'superseded', images - retained_images FROM sizes
UNION ALL SELECT 'outranked', retained_images - final_images FROM sizes
UNION ALL SELECT 'inserted', inserts FROM sizes
UNION ALL SELECT 'updated', updates FROM sizes
UNION ALL SELECT 'not_newer', final_images - inserts - updates FROM sizes
UNION ALL SELECT 'ods_deleted', count(*) FROM judged WHERE is_deleted
"""
