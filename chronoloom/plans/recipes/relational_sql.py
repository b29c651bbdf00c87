"""DuckDB reference queries for the relational recipes."""

from chronoloom.plans.accounts.sql import deduplicated_rows_sql
from chronoloom.plans.phones.sql import (
    CURRENT_BRIDGE,
    IS_CURRENT,
    IS_GOOD,
    IS_LOCAL,
    TYPES,
)
from chronoloom.plans.warehouse.sql import CHANGES, IN_ORDER

_PARTY_NAMES = f"(SELECT counterparty_rk, counterparty_name FROM {deduplicated_rows_sql('counterparty')})"

CONTACTS_WITH_BUSINESS_NAMES = """
    SELECT counterparty_rk, contact_type_cd AS phone_type_cd, effective_from_date AS business_start_dt,
           effective_to_date AS business_end_dt, contact_desc AS phone_num
    FROM counterparty_contact"""

ACCOUNTS_WITH_NUMBER_PARTS = """
    SELECT *, account_num[1:5] AS balance_digits, account_num[6:8] AS currency_digits,
           account_num[10:13] AS division_digits
    FROM bank_account"""

VERSIONS_ENTERED_OUT_OF_PERIOD = """
    SELECT * FROM counterparty
    WHERE processed_dttm < effective_from_date OR (processed_dttm >= effective_to_date AND NOT deleted_flg)"""

LOCAL_CONTACTS_OF_OTHER_TYPES = f"""
    SELECT * FROM counterparty_contact WHERE {IS_LOCAL} AND contact_type_cd NOT IN {TYPES}"""

LINKS_VALID_AT = """
    SELECT * FROM counterparty_x_uniq_counterparty
    WHERE effective_from_date < TIMESTAMP '2025-02-01 12:00:00'
      AND effective_to_date >= TIMESTAMP '2025-02-01 12:00:00'"""

LINK_STATUSES = f"""
    SELECT *, CASE WHEN effective_from_date > DATE '2025-02-01' THEN 'planned'
                   WHEN effective_to_date <= DATE '2025-02-01' THEN 'ended'
                   WHEN {IS_CURRENT} THEN 'current' END AS phase
    FROM counterparty_x_uniq_counterparty"""

OPERATION_LABELS = """
    SELECT change_seq, MAP {'I': 'insert', 'U': 'update', 'D': 'delete'}[operation_type] AS operation
    FROM cdc_tracking_products"""

CONTACT_QUALITY_FLAGS = f"""
    SELECT counterparty_rk, contact_desc, trust_system_flg IS TRUE AS is_trusted, {IS_GOOD} AS is_good
    FROM counterparty_contact"""

NEVER_UPDATED_PRODUCTS = (
    "SELECT * FROM tracking_products WHERE create_dttm IS NOT DISTINCT FROM update_dttm"
)

PARTY_TYPE_DESCRIPTIONS = f"""
    SELECT counterparty_rk, p.effective_from_date, counterparty_type_cd, src_cd, counterparty_type_desc
    FROM counterparty p JOIN {deduplicated_rows_sql("dict_counterparty_type")} USING (counterparty_type_cd, src_cd)"""

HOLDINGS_OF_CURRENT_PARTIES = f"""
    SELECT counterparty_rk, account_num, effective_from_date, counterparty_name
    FROM counterparty_x_account JOIN {_PARTY_NAMES} USING (counterparty_rk)"""

LOCAL_AND_MASTER_NAMES = f"""
    SELECT DISTINCT b.counterparty_rk, b.uniq_counterparty_rk AS mdm_customer_rk, l.counterparty_name,
           m.counterparty_name AS master_name
    FROM {CURRENT_BRIDGE} b
    JOIN {_PARTY_NAMES} l ON l.counterparty_rk = b.counterparty_rk
    JOIN {_PARTY_NAMES} m ON m.counterparty_rk = b.uniq_counterparty_rk"""

CHANGES_WITH_CALENDAR_FLAGS = """
    SELECT change_seq, strftime(load_dttm, '%Y%m%d')::INT AS date_key,
           isodow(load_dttm) <= 5 AS is_weekday, isodow(load_dttm) > 5 AS is_holiday
    FROM cdc_tracking_products"""

EXTRACT_ROWS_OF_CHANGED_PRODUCTS = """
    SELECT * FROM tracking_products
    SEMI JOIN (FROM cdc_tracking_products WHERE operation_type IN ('U', 'D')) USING (id)"""

ACCOUNT_HOLDERS = "SELECT * FROM counterparty SEMI JOIN counterparty_x_account USING (counterparty_rk)"

PARTIES_WITHOUT_CONTACTS = (
    "SELECT * FROM counterparty ANTI JOIN counterparty_contact USING (counterparty_rk)"
)

NEXT_PRODUCT_ID = """
    SELECT coalesce(max(id), 0) + 1 AS next_id FROM tracking_products
    WHERE snapshot_dttm = (SELECT max(snapshot_dttm) FROM tracking_products)"""

DISTINCT_CONTACTS = "SELECT DISTINCT * FROM counterparty_contact"

PHONE_SHARING = """
    SELECT *, count(counterparty_rk) OVER (PARTITION BY contact_desc) AS n_parties
    FROM (SELECT DISTINCT contact_desc, counterparty_rk FROM counterparty_contact)"""

LATEST_ACCOUNT_STATUSES = """
    SELECT DISTINCT account_num, effective_from_date, dict_status_cd,
           effective_from_date = max(effective_from_date) OVER (PARTITION BY account_num) AS is_latest
    FROM bank_account"""

PREVIOUS_STATUSES = f"""
    SELECT id, load_dttm, change_seq, status_nm, lag(status_nm) OVER ({IN_ORDER}) AS previous_status FROM {CHANGES}"""

NUMBERED_CHANGES = f"SELECT id, load_dttm, change_seq, row_number() OVER ({IN_ORDER}) AS change_no FROM {CHANGES}"

NEWEST_CONTACTS = """
    SELECT *, coalesce(effective_from_date = max(effective_from_date) OVER (PARTITION BY counterparty_rk), false)
              AS is_newest
    FROM counterparty_contact"""

KNOWN_PRODUCT_IDS = (
    "SELECT id FROM cdc_tracking_products UNION SELECT id FROM tracking_products"
)

DELIVERY_BACKLOG = """
    SELECT days_overdue::INT AS days_overdue, count(*) AS n_rows
    FROM (SELECT unnest(generate_series(1, batch_dttm::DATE - load_dttm::DATE - 1)) AS days_overdue
          FROM cdc_tracking_products)
    GROUP BY ALL"""
