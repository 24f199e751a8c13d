"""DuckDB reference queries for the `monitoring` plans, with exact values for their estimates."""

from keyferry.plans.common_sql import FEEDS, IS_IMAGE, listed, seconds_between

_LAG = seconds_between("header__timestamp", "data_entrada_raw_utc")

FEED_HEALTH_DAILY = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, data_entrada_raw_utc::DATE AS arrival_date,
           count(*) FILTER (header__change_oper = 'I') AS inserts,
           count(*) FILTER (header__change_oper = 'U') AS updates,
           count(*) FILTER (header__change_oper = 'D') AS deletes,
           count(*) FILTER (header__change_oper = 'B') AS before_images,
           count(*) - inserts - updates - deletes - before_images AS other_rows,
           count(*) FILTER (header__timestamp IS NULL) AS untimed_rows,
           count(*) FILTER ({_LAG} > 3600) AS late_rows, max({_LAG}) AS max_lag_seconds
    FROM {feed.table} GROUP BY arrival_date""" for name, feed in FEEDS.items())

EXACT_CHANGED_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table, arrival_date, count(*) AS change_rows,
           count(DISTINCT whole_key) AS day_keys,
           (sum(count(DISTINCT whole_key) FILTER (arrival_date = first_date))
               OVER (ORDER BY arrival_date))::BIGINT AS cumulative_keys
    FROM (SELECT data_entrada_raw_utc::DATE AS arrival_date, row({listed(feed.keys)}) AS whole_key,
                 min(arrival_date) OVER (PARTITION BY whole_key) AS first_date
          FROM {name}_changes WHERE {IS_IMAGE} AND {listed(feed.keys, "{} IS NOT NULL", " AND ")})
    GROUP BY arrival_date""" for name, feed in FEEDS.items())

SORTED_DAILY_LAGS = f"""
SELECT data_entrada_raw_utc::DATE AS arrival_date, list_sort(list({_LAG})) AS lags
FROM account_changes WHERE {IS_IMAGE} AND header__timestamp IS NOT NULL GROUP BY arrival_date
"""

ROWS_PER_ACCOUNT = """
SELECT account_id, count(*) FROM account_changes WHERE account_id IS NOT NULL GROUP BY account_id
"""

ROWS_PER_ARRIVAL_HOUR = """
SELECT date_trunc('hour', data_entrada_raw_utc) AS hour_start, count(*)
FROM account_changes GROUP BY hour_start
"""
