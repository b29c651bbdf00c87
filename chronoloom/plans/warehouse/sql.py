"""DuckDB reference SQL for the expected results of the warehouse queries."""

from chronoloom.sources.schemas import ACCOUNT_MODEL_SCHEMAS, ACCOUNTS_TABLE


def epoch_text(column: str) -> str:
    seconds = f"epoch_us(coalesce({column}, TIMESTAMP '1990-01-01'))::DECIMAL(24, 0) * 0.000001"
    return rf"regexp_replace(({seconds})::VARCHAR, '\.?0*$', '')"


def calendar_attributes_sql(day: str) -> str:
    return f"""
        strftime({day}, '%Y%m%d')::INT AS date_key, {day} AS date_actual, year({day})::INT AS year,
        quarter({day})::INT AS quarter, month({day})::INT AS month, week({day})::INT AS week,
        day({day})::INT AS day_of_month, dayofweek({day})::INT AS day_of_week,
        isodow({day}) <= 5 AS is_weekday, isodow({day}) > 5 AS is_holiday, year({day})::INT AS fiscal_year"""


CONTENT_TEXT = f"""
    coalesce(status_nm, '#$%^&') || {epoch_text("create_dttm")} || {epoch_text("update_dttm")} || operation_type"""

CHANGES = "(SELECT DISTINCT * FROM cdc_tracking_products)"
IN_ORDER = "PARTITION BY id ORDER BY load_dttm, change_seq"
IS_LAST = (
    "row_number() OVER (PARTITION BY id ORDER BY load_dttm DESC, change_seq DESC) = 1"
)
LAST_RUN = "(SELECT max(batch_dttm) FROM cdc_tracking_products)"
CHANGE_COLUMNS = (
    "id, status_nm, create_dttm, update_dttm, operation_type, load_dttm, hash"
)
_OPEN = "TIMESTAMP '2999-12-31 23:59:59'"
_PRECISE = "'%Y-%m-%d %H:%M:%S.%f'"

CHANGE_LOG_INGEST = (
    f"SELECT *, sha256({CONTENT_TEXT}) AS hash FROM cdc_tracking_products"
)

JUDGED_LOG = f"""(
    SELECT *, batch_dttm = min(batch_dttm) OVER (PARTITION BY id)
           OR batch_dttm = min(batch_dttm) OVER (PARTITION BY hash) AS is_loaded
    FROM ({CHANGE_LOG_INGEST}))"""

HISTORY_LOAD = f"""
    SELECT {CHANGE_COLUMNS}, batch_dttm AS valid_from_dttm,
           strftime(if(closing > batch_dttm, closing - INTERVAL 1 SECOND, {_OPEN}), '%Y-%m-%d %H:%M:%S')
               AS valid_to_dttm,
           if(operation_type = 'D', 'Y', 'N') AS deleted_flg,
           if(operation_type = 'D', update_dttm, NULL) AS deleted_dttm
    FROM (SELECT *, max(batch_dttm) FILTER (operation_type IN ('U', 'D')) OVER (PARTITION BY id) AS closing
          FROM {JUDGED_LOG} WHERE is_loaded)"""

STAGE_INCREMENT = f"""
    WITH log AS ({CHANGE_LOG_INGEST}), held AS (SELECT * FROM log WHERE batch_dttm < {LAST_RUN})
    SELECT {CHANGE_COLUMNS} FROM log
    WHERE id NOT IN (SELECT id FROM held) OR hash NOT IN (SELECT hash FROM held)"""

STAGE_INCREMENT_BY_PAIR = f"""
    SELECT * EXCLUDE (is_loaded), NOT is_loaded AS recovered FROM {JUDGED_LOG}
    QUALIFY batch_dttm = min(batch_dttm) OVER (PARTITION BY id, hash)"""

CALENDAR_LOAD = (
    f"SELECT {calendar_attributes_sql('load_dttm::DATE')} FROM ({HISTORY_LOAD})"
)

MART_ACTUAL = f"""
    SELECT * EXCLUDE (deleted_flg, deleted_dttm) FROM ({HISTORY_LOAD})
    WHERE deleted_flg = 'N' AND (valid_to_dttm > '2025-02-01 12:00:00' OR status_nm = 'stopped')"""

MART_OUTDATED = f"""
    SELECT * EXCLUDE (deleted_flg, deleted_dttm) FROM ({HISTORY_LOAD})
    WHERE deleted_flg = 'Y' OR valid_to_dttm < '2025-02-01 12:00:00'"""

_DATED_VERSIONS = f"""
    SELECT DISTINCT strftime(load_dttm, '%Y%m%d')::INT AS date_key, id, status_nm, create_dttm, update_dttm,
           operation_type, load_dttm, isodow(load_dttm) <= 5 AS is_weekday, isodow(load_dttm) > 5 AS is_holiday,
           hash, valid_from_dttm, valid_to_dttm
    FROM ({HISTORY_LOAD})"""
MART_OUT_OF_STOCK = f"{_DATED_VERSIONS} WHERE status_nm = 'out of stock'"
MART_STOPPED = f"{_DATED_VERSIONS} WHERE status_nm = 'stopped'"
MART_DELETED = f"{_DATED_VERSIONS} WHERE operation_type = 'D'"

WAREHOUSE_DAILY_REFRESH = f"""
    SELECT 'actual' AS mart, * FROM ({MART_ACTUAL})
    UNION ALL BY NAME SELECT 'outdated' AS mart, * FROM ({MART_OUTDATED})
    UNION ALL BY NAME SELECT 'out_of_stock' AS mart, * FROM ({MART_OUT_OF_STOCK})
    UNION ALL BY NAME SELECT 'stopped' AS mart, * FROM ({MART_STOPPED})
    UNION ALL BY NAME SELECT 'deleted' AS mart, * FROM ({MART_DELETED})"""

WAREHOUSE_REBUILD = f"""
    WITH log AS {JUDGED_LOG},
    closed AS (
        SELECT closing.batch_dttm, count(*) AS n
        FROM (SELECT DISTINCT id, batch_dttm FROM log WHERE is_loaded AND operation_type IN ('U', 'D')) closing
        JOIN log ON log.id = closing.id AND log.batch_dttm < closing.batch_dttm AND log.is_loaded
        GROUP BY ALL)
    SELECT batch_dttm AS run_dttm, count(*) AS delivered_rows, count(*) FILTER (is_loaded) AS loaded_rows,
           coalesce(any_value(n), 0) AS closed_rows,
           (sum(count(*) FILTER (is_loaded)) OVER (ORDER BY batch_dttm))::BIGINT AS history_rows
    FROM log LEFT JOIN closed USING (batch_dttm) GROUP BY batch_dttm"""

CURRENT_STATE = f"""
    SELECT id, status_nm, create_dttm, update_dttm, load_dttm, change_seq FROM cdc_tracking_products
    QUALIFY {IS_LAST} AND operation_type <> 'D'"""

LOG_COMPACTION = f"""
    SELECT * FROM {CHANGES} WHERE load_dttm >= TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT * FROM {CHANGES} WHERE load_dttm < TIMESTAMP '2025-01-01' QUALIFY {IS_LAST} AND operation_type <> 'D'"""

_NEXT_CHANGE_TIME = (
    f"strftime(coalesce(lead(load_dttm) OVER ({IN_ORDER}), {_OPEN}), {_PRECISE})"
)

HISTORY_CONTINUOUS = f"""
    SELECT change_seq, id, status_nm, create_dttm, update_dttm, operation_type, load_dttm AS valid_from_dttm,
           {_NEXT_CHANGE_TIME} AS valid_to_dttm, if(operation_type = 'D', 'Y', 'N') AS deleted_flg,
           if(operation_type = 'D', load_dttm, NULL) AS deleted_dttm
    FROM {CHANGES}"""

HISTORY_LATE_REPAIR = f"""
    WITH stored AS (SELECT *, {_NEXT_CHANGE_TIME} AS valid_to FROM {CHANGES} WHERE batch_dttm < {LAST_RUN}),
    rebuilt AS (SELECT *, {_NEXT_CHANGE_TIME} AS valid_to FROM {CHANGES}),
    last_stored AS (SELECT id, max((load_dttm, change_seq)) AS place FROM stored GROUP BY id)
    SELECT r.change_seq, r.id, if(s.id IS NULL, 'insert', 'update') AS action, r.load_dttm AS valid_from_dttm,
           s.valid_to AS old_valid_to_dttm, r.valid_to AS new_valid_to_dttm,
           s.id IS NULL AND coalesce(l.place > (r.load_dttm, r.change_seq), false) AS is_late
    FROM rebuilt r LEFT JOIN stored s ON s.change_seq = r.change_seq LEFT JOIN last_stored l ON l.id = r.id
    WHERE s.valid_to IS DISTINCT FROM r.valid_to"""

ONBOARD_SOURCE_TABLE = f"""
    WITH images AS (
        SELECT * FROM counterparty
        QUALIFY row_number() OVER (PARTITION BY counterparty_rk, processed_dttm
                                   ORDER BY counterparty_name DESC, counterparty_type_cd DESC, src_cd DESC) = 1),
    changed AS (
        SELECT * FROM images WINDOW by_time AS (PARTITION BY counterparty_rk ORDER BY processed_dttm)
        QUALIFY lag([counterparty_name, counterparty_type_cd, src_cd]) OVER by_time
                IS DISTINCT FROM [counterparty_name, counterparty_type_cd, src_cd])
    SELECT counterparty_rk, row_number() OVER w AS version_no, counterparty_name, counterparty_type_cd, src_cd,
           processed_dttm AS valid_from_dttm,
           strftime(coalesce(lead(processed_dttm) OVER w, {_OPEN}), {_PRECISE}) AS valid_to_dttm,
           lead(processed_dttm) OVER w IS NULL AS is_current
    FROM changed WINDOW w AS (PARTITION BY counterparty_rk ORDER BY processed_dttm)"""

_FIRST_EXTRACT = "(SELECT min(snapshot_dttm) FROM tracking_products)"
LAST_EXTRACT = "(SELECT max(snapshot_dttm) FROM tracking_products)"
CLEAN_EXTRACTS = """(
    SELECT * FROM tracking_products WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_dttm, id
                               ORDER BY update_dttm DESC, status_nm DESC, create_dttm DESC) = 1)"""

CAPTURE_CHANGES = f"""
    WITH earlier AS (SELECT * EXCLUDE (snapshot_dttm) FROM {CLEAN_EXTRACTS} WHERE snapshot_dttm = {_FIRST_EXTRACT}),
    later AS (SELECT * EXCLUDE (snapshot_dttm) FROM {CLEAN_EXTRACTS} WHERE snapshot_dttm = {LAST_EXTRACT})
    SELECT *, if(id IN (SELECT id FROM earlier), 'U', 'I') AS operation_type, {LAST_EXTRACT} AS load_dttm
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'D', {LAST_EXTRACT} FROM earlier ANTI JOIN later USING (id)"""

_SOURCE_AND_REQUESTS = f"""
    products AS (SELECT * EXCLUDE (snapshot_dttm) FROM tracking_products WHERE snapshot_dttm = {LAST_EXTRACT}),
    requests AS (SELECT * FROM {CHANGES} WHERE load_dttm >= {LAST_EXTRACT})"""

INSERT_WITH_KEYS = f"""
    WITH {_SOURCE_AND_REQUESTS}
    SELECT *, NULL::BIGINT AS request_seq FROM products
    UNION ALL
    SELECT row_number() OVER (ORDER BY load_dttm, change_seq) + (SELECT coalesce(max(id), 0) FROM products),
           'ordered', TIMESTAMP '2025-02-01 12:00:00', TIMESTAMP '2025-02-01 12:00:00', change_seq
    FROM requests WHERE operation_type = 'I'"""

UPDATE_BY_KEY = f"""
    WITH {_SOURCE_AND_REQUESTS},
    matched AS (
        SELECT p.*, r.status_nm AS wanted, r.id IS NOT NULL AND coalesce(p.status_nm <> 'stopped', false) AS updated
        FROM products p LEFT JOIN (FROM requests WHERE operation_type = 'U' QUALIFY {IS_LAST}) r ON r.id = p.id)
    SELECT id, if(updated, wanted, status_nm) AS status_nm, create_dttm,
           if(updated, TIMESTAMP '2025-02-01 12:00:00', update_dttm) AS update_dttm, updated
    FROM matched"""

DELETE_BY_KEY = f"""
    WITH {_SOURCE_AND_REQUESTS}
    SELECT * FROM products ANTI JOIN (FROM requests WHERE operation_type = 'D') USING (id)"""

REPLICA_MERGE = f"""
    WITH deciding AS (FROM cdc_tracking_products WHERE load_dttm >= {_FIRST_EXTRACT} QUALIFY {IS_LAST})
    SELECT id, status_nm, create_dttm, update_dttm, 'log' AS origin FROM deciding WHERE operation_type <> 'D'
    UNION ALL
    SELECT id, status_nm, create_dttm, update_dttm, 'snapshot'
    FROM {CLEAN_EXTRACTS} ANTI JOIN deciding USING (id) WHERE snapshot_dttm = {_FIRST_EXTRACT}"""

_DAYS = [f"TIMESTAMP '2025-01-{day} 12:00:00'" for day in (28, 29, 30, 31)]
SOURCE_TO_MARTS = f"""
    WITH requests AS (SELECT * FROM {CHANGES} WHERE load_dttm >= {LAST_EXTRACT}),
    opening AS (SELECT * EXCLUDE (snapshot_dttm) FROM {CLEAN_EXTRACTS} WHERE snapshot_dttm = {LAST_EXTRACT}),
    inserted AS (
        SELECT id, status_nm, {_DAYS[1]} AS create_dttm, {_DAYS[1]} AS update_dttm
        FROM ({INSERT_WITH_KEYS}) WHERE request_seq IS NOT NULL),
    revised AS (
        SELECT p.id, if(r.id IS NULL, p.status_nm, r.status_nm), p.create_dttm,
               if(r.id IS NULL, p.update_dttm, {_DAYS[2]}), r.id IS NOT NULL AS updated
        FROM (FROM opening UNION ALL FROM inserted) p
        LEFT JOIN (FROM requests WHERE operation_type = 'U' QUALIFY {IS_LAST}) r
               ON r.id = if(p.status_nm <> 'stopped', p.id, NULL)),
    captured AS MATERIALIZED (
        SELECT *, (load_dttm::DATE + 1)::TIMESTAMP AS batch_dttm
        FROM (SELECT *, 'I' AS operation_type, {_DAYS[0]} AS load_dttm FROM opening
              UNION ALL SELECT *, 'I', {_DAYS[1]} FROM inserted
              UNION ALL SELECT * EXCLUDE (updated), 'U', {_DAYS[2]} FROM revised WHERE updated
              UNION ALL SELECT * EXCLUDE (updated), 'D', {_DAYS[3]} FROM revised
                        WHERE id IN (SELECT id FROM requests WHERE operation_type = 'D')))
    {WAREHOUSE_DAILY_REFRESH.replace("cdc_tracking_products", "captured")}"""

_JUDGED_BY_PAIR = f"""(
    SELECT *, batch_dttm = min(batch_dttm) OVER (PARTITION BY id, hash) AS is_loaded FROM ({CHANGE_LOG_INGEST}))"""

HISTORY_LOAD_BY_PAIR = f"""
    SELECT 'history' AS table_name, * FROM ({HISTORY_LOAD})
    UNION ALL BY NAME SELECT * RENAME (mart AS table_name) FROM ({WAREHOUSE_DAILY_REFRESH})
    """.replace(JUDGED_LOG, _JUDGED_BY_PAIR)


def successive_changes_sql(snapshots_sql: str, times_sql: str, key: str) -> str:
    """Build SQL that diffs consecutive snapshots by their `taken` time. The first snapshot yields only inserts."""
    return f"""(
        WITH schedule AS (SELECT *, lead(taken) OVER (ORDER BY taken) AS next FROM (SELECT DISTINCT * FROM {times_sql})),
        later AS (FROM {snapshots_sql}),
        earlier AS (
            SELECT later.* REPLACE (next AS taken) FROM later JOIN schedule USING (taken) WHERE next IS NOT NULL)
        SELECT *, if(EXISTS (FROM earlier e WHERE e.{key} = c.{key} AND e.taken = c.taken), 'U', 'I') AS operation_type
        FROM (FROM later EXCEPT FROM earlier) c
        UNION ALL
        SELECT *, 'D' FROM earlier ANTI JOIN later USING ({key}, taken))"""


EXTRACT_TIMES = "SELECT snapshot_dttm AS taken FROM tracking_products"
EXTRACT_STATES = f"SELECT * RENAME (snapshot_dttm AS taken) FROM {CLEAN_EXTRACTS}"
_WEEK_LATER = f"{LAST_EXTRACT} + INTERVAL 7 DAY"
_CHANGES_UP_TO_NOW = successive_changes_sql(
    f"""({EXTRACT_STATES} UNION ALL SELECT id, status_nm, create_dttm, update_dttm, {_WEEK_LATER}
         FROM ({CURRENT_STATE}) WHERE {LAST_EXTRACT} IS NOT NULL)""",
    f"({EXTRACT_TIMES} UNION ALL SELECT {_WEEK_LATER})",
    "id",
)

CAPTURE_SUCCESSIVE_EXTRACTS = f"""
    SELECT * EXCLUDE (taken), taken AS load_dttm, sha256({CONTENT_TEXT}) AS hash FROM {_CHANGES_UP_TO_NOW}"""

_MONTHLY_RUNS = "generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2025-02-01', INTERVAL 1 MONTH) runs(taken)"
_OPEN_ACCOUNTS = f"""(
    SELECT account_num, account_type, dict_status_cd, dict_currency_cd, dict_bank_division_cd, taken
    FROM bank_account JOIN {_MONTHLY_RUNS} ON effective_from_date <= taken AND taken < effective_to_date
    QUALIFY dict_status_cd <> 'CLS' AND row_number() OVER (
        PARTITION BY account_num, taken ORDER BY effective_from_date DESC, processed_dttm DESC,
        {", ".join(f"{name} DESC" for name in ACCOUNT_MODEL_SCHEMAS[ACCOUNTS_TABLE].names)}) = 1)"""

ONBOARDED_TABLE_REFRESH = f"""
    SELECT * EXCLUDE (taken), taken AS valid_from_dttm,
           strftime(coalesce(lead(taken) OVER (PARTITION BY account_num ORDER BY taken) - INTERVAL 1 SECOND, {_OPEN}),
                    '%Y-%m-%d %H:%M:%S') AS valid_to_dttm,
           if(operation_type = 'D', 'Y', 'N') AS deleted_flg
    FROM {successive_changes_sql(_OPEN_ACCOUNTS, _MONTHLY_RUNS, "account_num")}"""
