"""DuckDB reference queries for the `keys` plans."""

from keyferry.plans.common_sql import ACCOUNT, IS_IMAGE, STOCK, marks, change_time_sql

KEY_CHANGE_PAIRS = f"""
SELECT DISTINCT header__change_seq, b.depot_code AS old_depot_code, b.sku_id AS old_sku_id,
       u.depot_code AS new_depot_code, u.sku_id AS new_sku_id, marked
FROM (SELECT *, CASE WHEN {marks(5)} AND {marks(6)} THEN 'both'
                     WHEN {marks(5)} THEN 'depot_code' ELSE 'sku_id' END AS marked
      FROM stock_changes WHERE {STOCK.changes_key}) u
JOIN (FROM stock_changes WHERE header__change_oper = 'B') b USING (header__change_seq)
"""

KEY_REUSE = f"""
WITH {ACCOUNT.steps()}
SELECT account_id, header__change_seq AS freed_seq, step_time AS freed_at,
       if(header__change_oper = 'D', 'delete', 'key_change') AS freed_by,
       lead(header__change_seq) OVER in_order AS reused_seq,
       lead(step_time) OVER in_order AS reused_at,
       lead(CASE WHEN header__change_oper = 'I' THEN 'insert'
                 WHEN {ACCOUNT.changes_key} THEN 'key_change' END) OVER in_order AS reused_by
FROM steps WINDOW in_order AS (PARTITION BY account_id ORDER BY header__change_seq)
QUALIFY NOT is_live AND reused_by IS NOT NULL
"""

_LINKS = f"""
links AS (
    SELECT header__change_seq AS seq,
           min(account_id) FILTER (header__change_oper = 'B') AS old_id,
           min(account_id) FILTER ({ACCOUNT.changes_key}) AS new_id,
           min({change_time_sql("c")}) FILTER (header__change_oper = 'B') AS left_at
    FROM account_changes c WHERE header__change_seq IS NOT NULL
    GROUP BY header__change_seq HAVING old_id <> new_id)"""

# Link each key change to the next key change or delete, then traverse each chain, one row per hop.
_WALKS = f"""{_LINKS},
exits AS (
    SELECT old_id AS id, seq, left_at, false AS is_delete FROM links
    UNION ALL SELECT account_id, header__change_seq, {change_time_sql("c")}, true FROM account_changes c
    WHERE header__change_oper = 'D' AND header__change_seq IS NOT NULL),
onward AS (
    SELECT l.*, if(is_delete, NULL, e.seq) AS next_seq, coalesce(is_delete, false) AS deleted
    FROM links l LEFT JOIN exits e ON e.id = l.new_id AND e.seq > l.seq
    QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY e.seq, is_delete) = 1),
walks AS (
    SELECT seq AS start_seq, new_id, next_seq, deleted, 1::BIGINT AS hops FROM onward
    UNION ALL
    SELECT start_seq, o.new_id, o.next_seq, o.deleted, hops + 1
    FROM walks w JOIN onward o ON o.seq = w.next_seq),
ends AS (
    SELECT start_seq AS seq, new_id AS final_id, hops, deleted FROM walks WHERE next_seq IS NULL)"""

KEY_LINEAGE = f"""
WITH RECURSIVE {_WALKS}
SELECT seq AS header__change_seq, old_id AS old_account_id, new_id AS new_account_id,
       final_id AS final_account_id, hops, deleted
FROM links JOIN ends USING (seq)
"""

REKEY_CHILD_ROWS = f"""
WITH RECURSIVE {_WALKS},
starts AS (
    SELECT policy_id, account_id, if(is_delete, NULL, seq) AS seq
    FROM (SELECT *, row_number() OVER () AS row_no FROM policy_ods) p
    LEFT JOIN exits e ON e.id = p.account_id AND left_at > {change_time_sql("p")}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY e.seq, is_delete) = 1)
SELECT policy_id, account_id AS old_account_id, coalesce(final_id, account_id) AS account_id,
       coalesce(hops, 0) AS hops
FROM starts LEFT JOIN ends USING (seq)
"""

KEY_FAMILIES = f"""
WITH RECURSIVE {_LINKS},
edges AS (SELECT old_id AS here, new_id AS there FROM links UNION SELECT new_id, old_id FROM links),
reached AS (
    SELECT here AS account_id, here AS relative_id FROM edges
    UNION
    SELECT there, relative_id FROM reached JOIN edges ON here = account_id
    WHERE relative_id < there),
families AS (SELECT account_id, min(relative_id) AS family_id FROM reached GROUP BY account_id)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM families
"""

STABLE_ROW_IDENTITY = f"""
WITH RECURSIVE {_LINKS},
entries AS (
    SELECT new_id AS id, seq, old_id AS from_id FROM links
    UNION SELECT account_id, header__change_seq, NULL FROM account_changes
    WHERE header__change_oper = 'I' AND header__change_seq IS NOT NULL),
backward AS (
    SELECT l.seq AS link_seq, e.seq, e.from_id
    FROM links l LEFT JOIN entries e ON e.id = l.old_id AND e.seq < l.seq
    QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY e.seq DESC, from_id NULLS LAST) = 1),
starts AS (
    SELECT account_id, header__change_seq, seq, from_id
    FROM account_changes LEFT JOIN entries ON id = account_id AND seq <= header__change_seq
    WHERE {IS_IMAGE} AND account_id IS NOT NULL AND header__change_seq IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, header__change_seq ORDER BY seq DESC, from_id NULLS LAST) = 1),
walks AS (
    SELECT *, account_id AS id, 0::BIGINT AS key_changes FROM starts
    UNION ALL
    SELECT account_id, header__change_seq, b.seq, b.from_id, w.from_id, key_changes + 1
    FROM walks w JOIN backward b ON link_seq = w.seq WHERE w.from_id IS NOT NULL)
SELECT account_id, header__change_seq, id AS origin_account_id, seq AS origin_seq, key_changes
FROM walks WHERE from_id IS NULL
"""
