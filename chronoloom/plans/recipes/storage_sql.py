"""DuckDB reference queries for the storage recipes."""

from chronoloom.plans.accounts.sql import accepted_rows_sql, upsert_sql
from chronoloom.plans.warehouse.sql import LAST_EXTRACT

ALL_CONTACTS = "SELECT * FROM counterparty_contact"
HOLDINGS_IN_NEW_TABLE = "SELECT * FROM counterparty_x_account"
LANDED_PARTIES = f"SELECT * EXCLUDE (line_id) FROM {accepted_rows_sql('counterparty')}"
STORED_CONTACT_COUNTS = "SELECT counterparty_rk, count(*) AS n_contacts FROM counterparty_contact GROUP BY ALL"
ACCUMULATED_EXTRACTS = "SELECT * FROM tracking_products"
REFRESHED_EXTRACT = (
    f"SELECT * FROM tracking_products WHERE snapshot_dttm = {LAST_EXTRACT}"
)
VERIFIED_ACCOUNTS = "SELECT * FROM bank_account"
CHART_OF_ACCOUNTS_LOAD = upsert_sql("dict_balance_account")

TRUNCATION_ROW_COUNTS = """
    SELECT 'before' AS moment, count(*) AS n_rows FROM cdc_tracking_products UNION ALL SELECT 'after', 0"""

ROWS_LOADED = """
    SELECT 'bank_account' AS table_name, count(*) AS n_rows FROM bank_account
    UNION ALL SELECT 'counterparty_x_account', count(*) FROM counterparty_x_account"""
