"""DuckDB SQL defining the expected results of the phone queries."""

SOURCES = "['MDMP', 'WAYN', 'RTLL', 'RTLS', 'CFTB']"
TYPES = "['NotificPhone', 'ATMPhone', 'MobilePersonalPhone', 'MobileWorkNumber', 'HomePhone']"
IS_LOCAL = "src_cd IN ('WAYN', 'RTLL', 'RTLS', 'CFTB')"
IS_GOOD = (
    "coalesce(contact_quality_code IN ('GOOD', 'GOOD;;', 'GOOD_REPLACED_CODE'), false)"
)
IS_PHONE = f"contact_type_cd IN {TYPES} AND contact_desc IS NOT NULL"
IS_INDIVIDUAL = """counterparty_type_cd IN (
    SELECT counterparty_type_cd FROM dict_counterparty_type
    WHERE src_cd = 'MDMP' AND counterparty_type_desc = 'физическое лицо')"""
_FLAGS = "notification_flg, atm_flg, trust_system_flg, duplication_flg, main_dup_flg, main_phone_flg"
_VERSION_WINDOW = f"""
    PARTITION BY mdm_customer_rk, phone_type_cd, phone_num ORDER BY business_start_dt, business_end_dt, {_FLAGS}"""


def _valid_on_sql(as_of_date: str) -> str:
    return f"effective_from_date <= DATE '{as_of_date}' AND effective_to_date > DATE '{as_of_date}'"


def _customers_sql(as_of_date: str) -> str:
    return f"""(
        SELECT DISTINCT counterparty_rk FROM counterparty
        WHERE src_cd = 'MDMP' AND {_valid_on_sql(as_of_date)} AND {IS_INDIVIDUAL})"""


def _rekeyed_contacts_sql(as_of_date: str) -> str:
    return f"""(
        SELECT DISTINCT * EXCLUDE (own), (5000 - 1000 * list_position({SOURCES}, own))::INT AS src_cd_value,
               own AS src_cd_original
        FROM (SELECT *, src_cd AS own FROM counterparty_contact WHERE src_cd = 'MDMP'
              UNION ALL
              SELECT c.* REPLACE (b.uniq_counterparty_rk AS counterparty_rk, b.src_cd AS src_cd), c.src_cd
              FROM (FROM counterparty_contact WHERE {IS_LOCAL}) c
              JOIN (FROM counterparty_x_uniq_counterparty WHERE {_valid_on_sql(as_of_date)}) b
                ON b.counterparty_rk = c.counterparty_rk)
        WHERE counterparty_rk IN {_customers_sql(as_of_date)})"""


def _scored_contacts_sql(as_of_date: str) -> str:
    return f"""(
        WITH flagged AS (
            SELECT *, count(contact_desc) OVER (PARTITION BY contact_desc, effective_to_date) > 1 AS duplication_flg,
                   max(effective_from_date) OVER (PARTITION BY contact_desc) AS latest_1,
                   max(effective_from_date) OVER (PARTITION BY counterparty_rk) AS latest_2
            FROM {_rekeyed_contacts_sql(as_of_date)}),
        scored AS (
            SELECT *, 10000000 * (effective_to_date > DATE '{as_of_date}' IS TRUE)::INT + 1000000 * (NOT duplication_flg)::INT
                      + 100000 * (trust_system_flg IS TRUE)::INT + 10000 * {IS_GOOD}::INT + src_cd_value
                      + 500 - 100 * list_position({TYPES}, contact_type_cd) AS merit,
                   (merit + 10 * (effective_from_date = latest_1 IS TRUE)::INT)::INT AS value_1,
                   (merit + 10 * (effective_from_date = latest_2 IS TRUE)::INT)::INT AS value_2
            FROM flagged)
        SELECT *, contact_type_cd IS NOT DISTINCT FROM 'NotificPhone' AS notification_flg,
               contact_type_cd IS NOT DISTINCT FROM 'ATMPhone' AS atm_flg,
               NOT duplication_flg OR value_1 = max(value_1) OVER (PARTITION BY contact_desc) AS main_dup_flg,
               (value_2 = max(value_2) OVER (PARTITION BY counterparty_rk)) IS TRUE AS main_phone_flg
        FROM scored)"""


def _phone_versions_sql(as_of_date: str) -> str:
    return f"""(
        SELECT counterparty_rk AS mdm_customer_rk, contact_type_cd AS phone_type_cd,
               effective_from_date AS business_start_dt, effective_to_date AS business_end_dt,
               contact_desc AS phone_num, {_FLAGS}
        FROM {_scored_contacts_sql(as_of_date)})"""


def _phone_history_sql(as_of_date: str) -> str:
    return f"""
        SELECT * FROM {_phone_versions_sql(as_of_date)}
        QUALIFY lag([{_FLAGS}]) OVER ({_VERSION_WINDOW}) IS DISTINCT FROM [{_FLAGS}]"""


IS_CURRENT = _valid_on_sql("2025-02-01")
CUSTOMERS = _customers_sql("2025-02-01")
REKEYED_CONTACTS = _rekeyed_contacts_sql("2025-02-01")
SCORED_CONTACTS = _scored_contacts_sql("2025-02-01")
CURRENT_BRIDGE = f"(SELECT * FROM counterparty_x_uniq_counterparty WHERE {IS_CURRENT})"
CUSTOMER_PHONES = f"""(
    SELECT * RENAME (contact_desc AS phone_num)
    FROM (SELECT *, counterparty_rk AS mdm_customer_rk FROM counterparty_contact WHERE src_cd = 'MDMP'
          UNION ALL
          SELECT c.*, b.uniq_counterparty_rk FROM counterparty_contact c JOIN {CURRENT_BRIDGE} b USING (counterparty_rk)
          WHERE c.src_cd IS DISTINCT FROM 'MDMP')
    WHERE mdm_customer_rk IS NOT NULL AND {IS_PHONE})"""

PHONE_HISTORY = _phone_history_sql("2025-02-01")

PHONE_HISTORY_EXTENDED = f"""
    WITH marked AS (
        SELECT *, row_number() OVER w AS place,
               (lag([{_FLAGS}]) OVER w IS NOT DISTINCT FROM [{_FLAGS}]
                AND business_start_dt <= lag(business_end_dt) OVER w) IS NOT TRUE AS begins
        FROM {_phone_versions_sql("2025-02-01")} WINDOW w AS ({_VERSION_WINDOW})),
    numbered AS (SELECT *, count(*) FILTER (begins) OVER ({_VERSION_WINDOW}, place) AS period_no FROM marked)
    SELECT DISTINCT mdm_customer_rk, phone_type_cd, first(business_start_dt ORDER BY place) AS business_start_dt,
           max(business_end_dt) AS business_end_dt, phone_num, {_FLAGS}
    FROM numbered GROUP BY mdm_customer_rk, phone_type_cd, phone_num, period_no, {_FLAGS}"""

PHONE_HISTORY_MERGE = f"""
    WITH published AS ({_phone_history_sql("2025-01-01")}), rebuilt AS ({PHONE_HISTORY})
    SELECT 'insert' AS action, * FROM (FROM rebuilt EXCEPT FROM published)
    UNION ALL
    SELECT 'delete', * FROM (FROM published EXCEPT FROM rebuilt)"""

CONSOLIDATE_CONTACTS = (
    f"SELECT DISTINCT * EXCLUDE (src_cd_original) FROM {REKEYED_CONTACTS}"
)

SCORE_CONTACTS = f"""
    SELECT counterparty_rk, contact_desc, contact_type_cd, effective_from_date, effective_to_date,
           src_cd_original AS src_cd, duplication_flg, value_1, value_2
    FROM {SCORED_CONTACTS}"""

CONTACT_DROP_REASONS = f"""
    WITH masters AS (SELECT counterparty_rk FROM counterparty WHERE src_cd = 'MDMP' AND {IS_CURRENT}),
    links AS {CURRENT_BRIDGE}, customers AS {CUSTOMERS}
    SELECT src_cd, reason, count(*) AS n_rows FROM (
        SELECT src_cd, CASE
            WHEN (src_cd IN {SOURCES}) IS NOT TRUE THEN 'unknown_source'
            WHEN counterparty_rk IS NULL THEN 'no_key'
            WHEN src_cd = 'MDMP' THEN CASE
                WHEN counterparty_rk IN (FROM customers) THEN 'kept'
                WHEN counterparty_rk IN (FROM masters) THEN 'not_individual'
                ELSE 'no_current_master' END
            WHEN counterparty_rk IN (SELECT counterparty_rk FROM links WHERE uniq_counterparty_rk IN (FROM customers))
                THEN 'kept'
            WHEN counterparty_rk IN (SELECT counterparty_rk FROM links WHERE uniq_counterparty_rk IN (FROM masters))
                THEN 'not_individual'
            WHEN counterparty_rk IN (SELECT counterparty_rk FROM links) THEN 'no_current_master'
            WHEN counterparty_rk IN (SELECT counterparty_rk FROM counterparty_x_uniq_counterparty)
                THEN 'link_not_current'
            ELSE 'never_linked' END AS reason
        FROM counterparty_contact)
    GROUP BY ALL"""


def _master_key_sql(date_expr: str) -> str:
    return f"""(
        SELECT first(b.uniq_counterparty_rk ORDER BY b.effective_from_date DESC, b.uniq_counterparty_rk)
        FROM counterparty_x_uniq_counterparty b
        WHERE b.counterparty_rk = c.counterparty_rk AND b.uniq_counterparty_rk IS NOT NULL
          AND b.effective_from_date <= {date_expr} AND b.effective_to_date > {date_expr})"""


CONTACT_MASTER_AS_OF = f"""
    SELECT *, (master_then <> master_now) IS TRUE AS relinked
    FROM (SELECT *, {_master_key_sql("c.effective_from_date")} AS master_then,
                 {_master_key_sql("DATE '2025-02-01'")} AS master_now
          FROM (SELECT DISTINCT counterparty_rk, contact_desc, effective_from_date
                FROM counterparty_contact WHERE {IS_LOCAL}) c)"""

PHONE_PERIODS = f"""
    WITH held AS (FROM {CUSTOMER_PHONES} WHERE effective_from_date < effective_to_date),
    starts AS (
        SELECT DISTINCT mdm_customer_rk, phone_num, effective_from_date AS period_from FROM held h
        WHERE NOT EXISTS (
            FROM held e WHERE e.mdm_customer_rk = h.mdm_customer_rk AND e.phone_num = h.phone_num
              AND e.effective_from_date < h.effective_from_date AND e.effective_to_date >= h.effective_from_date))
    SELECT h.mdm_customer_rk, h.phone_num, period_from, max(effective_to_date) AS period_to,
           count(DISTINCT src_cd) AS n_sources
    FROM held h ASOF JOIN starts s
      ON s.mdm_customer_rk = h.mdm_customer_rk AND s.phone_num = h.phone_num AND h.effective_from_date >= s.period_from
    GROUP BY ALL"""

MAIN_PHONE_TIMELINE = f"""
    WITH held AS (FROM {CUSTOMER_PHONES} WHERE effective_from_date < effective_to_date AND src_cd IN {SOURCES}),
    stretches AS (
        SELECT *, lead(first_day) OVER (PARTITION BY mdm_customer_rk ORDER BY first_day) AS next_day
        FROM (SELECT DISTINCT mdm_customer_rk, unnest([effective_from_date, effective_to_date]) AS first_day
              FROM held)),
    won AS (
        SELECT s.*, min({{
                   'untrusted': trust_system_flg IS NOT TRUE, 'bad': NOT {IS_GOOD},
                   'source': list_position({SOURCES}, src_cd), 'type': list_position({TYPES}, contact_type_cd),
                   'age': DATE '2999-12-31' - effective_from_date, 'phone': phone_num}}).phone AS phone_num
        FROM stretches s JOIN held h
          ON h.mdm_customer_rk = s.mdm_customer_rk
         AND effective_from_date <= first_day AND effective_to_date > first_day
        GROUP BY ALL),
    marked AS (
        SELECT *, (lag(phone_num) OVER w = phone_num AND lag(next_day) OVER w = first_day) IS NOT TRUE AS begins
        FROM won WINDOW w AS (PARTITION BY mdm_customer_rk ORDER BY first_day))
    SELECT mdm_customer_rk, min(first_day) AS period_from, max(next_day) AS period_to, phone_num
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY mdm_customer_rk ORDER BY first_day) AS run FROM marked)
    GROUP BY mdm_customer_rk, run, phone_num"""

SHARED_PHONES = f"""
    SELECT phone_num, count(DISTINCT mdm_customer_rk) AS n_customers,
           count(DISTINCT mdm_customer_rk) FILTER (contact_type_cd = 'NotificPhone') AS n_notified,
           first(mdm_customer_rk ORDER BY effective_from_date, mdm_customer_rk) AS first_customer_rk,
           min(effective_from_date) AS held_since
    FROM {CUSTOMER_PHONES} WHERE {IS_CURRENT} GROUP BY phone_num HAVING n_customers > 1"""

PHONE_HANDOVERS = f"""
    WITH holders AS (
        SELECT phone_num, mdm_customer_rk, min(effective_from_date) AS taken_date, max(effective_to_date) AS left_date
        FROM {CUSTOMER_PHONES} WHERE effective_from_date < effective_to_date GROUP BY ALL),
    followed AS (
        SELECT *, max({{'left_date': left_date, 'customer': mdm_customer_rk}}) OVER (
            PARTITION BY phone_num ORDER BY taken_date, mdm_customer_rk
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
        FROM holders)
    SELECT phone_num, mdm_customer_rk AS new_customer_rk, earlier.customer AS old_customer_rk,
           earlier.left_date AS released_date, taken_date, (taken_date - earlier.left_date)::INT AS idle_days
    FROM followed WHERE taken_date >= earlier.left_date"""

PHONE_NORMALIZE = f"""
    WITH spelled AS (
        SELECT contact_desc, count(*) AS n_rows, regexp_replace(contact_desc, '[^0-9]', '', 'g') AS digits
        FROM counterparty_contact WHERE {IS_PHONE} GROUP BY contact_desc),
    canonical AS (
        SELECT *, if(length(digits) = 10 OR (length(digits) = 11 AND digits[1] IN ('7', '8')),
                     '+7' || right(digits, 10), NULL) AS canonical_phone
        FROM spelled)
    SELECT contact_desc, n_rows, canonical_phone,
           (canonical_phone = '+7' || repeat(right(digits, 1), 10)) IS TRUE AS is_placeholder,
           nullif(count(canonical_phone) OVER (PARTITION BY canonical_phone), 0) AS n_spellings
    FROM canonical"""

SOURCE_SCORECARD = f"""
    SELECT ['source_type', 'source', 'type', 'total'][grouping(src_cd, contact_type_cd) + 1] AS grain,
           src_cd, contact_type_cd, count(*) AS n_rows,
           count(DISTINCT counterparty_rk) AS n_parties, count(DISTINCT contact_desc) AS n_values,
           count(*) FILTER ({IS_CURRENT}) / count(*) AS current_share,
           count(*) FILTER (trust_system_flg) / count(*) AS trusted_share,
           count(*) FILTER ({IS_GOOD}) / count(*) AS good_share
    FROM counterparty_contact GROUP BY CUBE (src_cd, contact_type_cd) HAVING n_rows > 0"""
