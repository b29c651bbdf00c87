"""DuckDB reference queries for the data quality checks."""

from chronoloom.plans.phones.sql import PHONE_HISTORY
from chronoloom.plans.warehouse.sql import (
    CHANGES,
    CLEAN_EXTRACTS,
    HISTORY_LOAD,
    IN_ORDER,
    JUDGED_LOG,
)

_KEYS_AS_TEXT = {
    "counterparty": "counterparty_rk::VARCHAR",
    "bank_account": "account_num",
    "counterparty_x_account": "counterparty_rk || '|' || account_num",
    "dict_bank_division": "dict_bank_division_cd",
    "dict_balance_account": "dict_balance_account_2_cd",
}
_STATUSES = "SELECT dict_cd FROM dict_account_code WHERE dict_nm = 'status'"
_CURRENCIES = "SELECT dict_cd FROM dict_account_code WHERE dict_nm = 'currency'"
_PARTIES = "SELECT counterparty_rk FROM counterparty"
_IS_VALID_ACCOUNT_NUMBER = "regexp_full_match(account_num, '[0-9]{20}')"

CHECK_REQUIRED = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, counterparty_rk, count(*) AS n_rows
        FROM {table} WHERE {column} IS NULL GROUP BY ALL"""
    for table, extra_columns in {
        "counterparty": ["counterparty_type_cd"],
        "counterparty_contact": ["contact_desc", "contact_type_cd"],
        "counterparty_x_uniq_counterparty": ["uniq_counterparty_rk"],
    }.items()
    for column in [
        "counterparty_rk",
        "effective_from_date",
        "effective_to_date",
        "src_cd",
        *extra_columns,
    ]
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, effective_from_date, count(*) AS n_rows,
               count(DISTINCT whole_row) AS n_variants
        FROM {table} whole_row GROUP BY ALL HAVING n_rows > 1"""
    for table, key in _KEYS_AS_TEXT.items()
)

CHECK_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
               count(*) AS n_rows
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}) GROUP BY ALL"""
    for table, column, parent_keys_sql in [
        ("bank_account", "dict_status_cd", _STATUSES),
        ("bank_account", "dict_currency_cd", _CURRENCIES),
        (
            "bank_account",
            "dict_balance_account_2_cd",
            "SELECT dict_balance_account_2_cd FROM dict_balance_account",
        ),
        (
            "bank_account",
            "dict_bank_division_cd",
            "SELECT dict_bank_division_cd FROM dict_bank_division",
        ),
        (
            "counterparty",
            "counterparty_type_cd",
            "SELECT counterparty_type_cd FROM dict_counterparty_type",
        ),
        (
            "counterparty_x_account",
            "account_num",
            "SELECT account_num FROM bank_account",
        ),
        ("counterparty_x_account", "counterparty_rk", _PARTIES),
        ("counterparty_contact", "counterparty_rk", _PARTIES),
        ("counterparty_x_uniq_counterparty", "counterparty_rk", _PARTIES),
        ("counterparty_x_uniq_counterparty", "uniq_counterparty_rk", _PARTIES),
    ]
)

_PERIODS = " UNION ".join(
    f"SELECT '{table}' AS table_name, {key} AS key_value, effective_from_date, effective_to_date FROM {table}"
    for table, key in _KEYS_AS_TEXT.items()
)
CHECK_INTERVALS = f"""
    WITH periods AS ({_PERIODS}),
    sound AS (
        SELECT *, max(effective_to_date) OVER (
            PARTITION BY table_name, key_value ORDER BY effective_from_date, effective_to_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM periods WHERE effective_from_date < effective_to_date)
    SELECT * EXCLUDE (reach), if(effective_from_date < reach, 'overlap', 'gap') AS rule, reach AS covered_until
    FROM sound WHERE effective_from_date <> reach
    UNION ALL
    SELECT *, if(effective_from_date = effective_to_date, 'empty', 'inverted'), NULL
    FROM periods WHERE effective_from_date >= effective_to_date"""

CHECK_ACCOUNTS = f"""
    WITH versions AS (SELECT DISTINCT * FROM bank_account),
    links AS (
        FROM (SELECT DISTINCT * FROM counterparty_x_account)
        JOIN (SELECT account_num, min(account_open_date) AS opened, min(account_close_date) AS closed
              FROM bank_account GROUP BY ALL) USING (account_num))
    SELECT rule, account_num, count(*) AS n_rows FROM (
        SELECT 'closed_before_opened' AS rule, account_num FROM versions WHERE account_close_date < account_open_date
        UNION ALL SELECT 'bad_number', account_num FROM versions WHERE NOT {_IS_VALID_ACCOUNT_NUMBER}
        UNION ALL SELECT 'balance_mismatch', account_num FROM versions
                  WHERE {_IS_VALID_ACCOUNT_NUMBER} AND account_num[1:5] <> dict_balance_account_2_cd
        UNION ALL SELECT 'currency_mismatch', account_num FROM versions
                  WHERE {_IS_VALID_ACCOUNT_NUMBER} AND account_num[6:8] <> dict_currency_cd
        UNION ALL SELECT 'division_mismatch', account_num FROM versions
                  WHERE {_IS_VALID_ACCOUNT_NUMBER} AND account_num[10:13] <> dict_bank_division_cd
        UNION ALL SELECT 'link_before_opening', account_num FROM links WHERE effective_from_date < opened
        UNION ALL SELECT 'link_after_closing', account_num FROM links WHERE effective_from_date > closed)
    GROUP BY ALL"""

ACCOUNT_QUALITY_GATE = f"""
    SELECT *, failed_rules = '' AS published FROM (
        SELECT account_num, count(*) AS n_versions, concat_ws(',',
            if({_IS_VALID_ACCOUNT_NUMBER}, NULL, 'number'),
            if(bool_or(effective_to_date < effective_from_date OR account_close_date < account_open_date),
               'dates', NULL),
            if(count(*) > count(DISTINCT effective_from_date), 'unique', NULL),
            if(bool_and(dict_status_cd IN ({_STATUSES}) AND dict_currency_cd IN ({_CURRENCIES})), NULL, 'codes'),
            if(account_num IN (SELECT account_num FROM counterparty_x_account WHERE counterparty_rk IN ({_PARTIES})),
               NULL, 'holder')) AS failed_rules
        FROM (SELECT DISTINCT * FROM bank_account) GROUP BY account_num)"""

CHECK_PHONES = f"""
    WITH valid AS (
        FROM ({PHONE_HISTORY}) WHERE business_start_dt <= DATE '2025-02-01' AND business_end_dt > DATE '2025-02-01')
    SELECT rule, 'phone_history' AS table_name, key_value, n FROM (
        SELECT mdm_customer_rk::VARCHAR AS key_value, count(DISTINCT phone_num) FILTER (main_phone_flg) AS n,
               if(n = 0, 'no_main_phone', 'several_main_phones') AS rule
        FROM valid GROUP BY mdm_customer_rk HAVING n <> 1
        UNION ALL
        SELECT phone_num, count(DISTINCT mdm_customer_rk) FILTER (main_dup_flg) AS n,
               if(n = 0, 'no_owner', 'several_owners')
        FROM valid WHERE duplication_flg GROUP BY phone_num HAVING n <> 1
        UNION ALL
        SELECT phone_num, count(*), 'undecided_owner' FROM valid WHERE main_dup_flg IS NULL GROUP BY phone_num)"""

CHECK_BRIDGE_CONFLICTS = """
    WITH links AS (
        FROM counterparty_x_uniq_counterparty WHERE effective_from_date IS NOT NULL AND effective_to_date IS NOT NULL)
    SELECT DISTINCT counterparty_rk, a.uniq_counterparty_rk AS master_a, b.uniq_counterparty_rk AS master_b,
           greatest(a.effective_from_date, b.effective_from_date) AS overlap_from,
           least(a.effective_to_date, b.effective_to_date) AS overlap_to,
           overlap_from <= DATE '2025-02-01' AND overlap_to > DATE '2025-02-01' AS is_current
    FROM links a JOIN links b USING (counterparty_rk) WHERE master_a < master_b AND overlap_from < overlap_to"""

CHECK_CHANGE_SEQUENCE = f"""
    WITH steps AS (
        SELECT *, operation_type AS op, lag(operation_type, 1, 'D') OVER w <> 'D' AS live,
               lag(status_nm) OVER w AS old_status,
               status_nm IS NOT DISTINCT FROM lag(status_nm) OVER w
               AND create_dttm IS NOT DISTINCT FROM lag(create_dttm) OVER w
               AND update_dttm IS NOT DISTINCT FROM lag(update_dttm) OVER w AS same
        FROM {CHANGES} WINDOW w AS ({IN_ORDER}))
    FROM (SELECT change_seq, unnest([
                     if(op NOT IN ('I', 'U', 'D'), 'unknown_operation', NULL),
                     if(op = 'I' AND live, 'insert_while_live', NULL),
                     if(op IN ('U', 'D') AND NOT live, 'change_without_insert', NULL),
                     if(op = 'U' AND live AND old_status = 'stopped', 'update_after_stopped', NULL),
                     if(op = 'U' AND live AND same, 'empty_update', NULL),
                     if(op = 'D' AND live AND NOT same, 'delete_image_differs', NULL)]) AS rule, id, load_dttm
          FROM steps)
    WHERE rule IS NOT NULL"""

CHECK_HISTORY = f"""
    WITH history AS ({HISTORY_LOAD}),
    versions AS (
        SELECT id, count(*) FILTER (valid_to_dttm = '2999-12-31 23:59:59') AS open_versions,
               count(*) FILTER (is_overlapped) AS overlapping_versions
        FROM (SELECT *, EXISTS (FROM history later
                                WHERE later.id = h.id AND later.valid_from_dttm > h.valid_from_dttm
                                  AND later.valid_from_dttm <= h.valid_to_dttm::TIMESTAMP) AS is_overlapped
              FROM history h)
        GROUP BY id),
    skipped AS (
        SELECT id, count(*) FILTER (NOT is_loaded) AS skipped_rows,
               count(*) FILTER (NOT is_loaded AND operation_type = 'D') AS skipped_deletes
        FROM {JUDGED_LOG} GROUP BY id)
    FROM skipped JOIN versions USING (id) WHERE skipped_rows > 0 OR overlapping_versions > 0 OR open_versions > 1"""

SOURCE_RECONCILE = f"""
    WITH logged AS (
        FROM (SELECT DISTINCT snapshot_dttm FROM tracking_products)
        JOIN cdc_tracking_products ON load_dttm < snapshot_dttm
        QUALIFY row_number() OVER (PARTITION BY snapshot_dttm, id ORDER BY load_dttm DESC, change_seq DESC) = 1
            AND operation_type <> 'D')
    SELECT snapshot_dttm, id,
           CASE WHEN l.id IS NULL THEN 'missing_in_log' WHEN s.id IS NULL THEN 'missing_in_source'
                ELSE 'different' END AS finding,
           s.status_nm AS source_status, l.status_nm AS log_status
    FROM {CLEAN_EXTRACTS} s FULL JOIN logged l USING (snapshot_dttm, id)
    WHERE l.id IS NULL OR s.id IS NULL OR s.status_nm IS DISTINCT FROM l.status_nm
       OR s.create_dttm IS DISTINCT FROM l.create_dttm OR s.update_dttm IS DISTINCT FROM l.update_dttm"""
