"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from chronoloom.plans.accounts.sql import accepted_rows_sql
from chronoloom.plans.phones.sql import CURRENT_BRIDGE, IS_LOCAL, PHONE_HISTORY
from chronoloom.plans.products.sql import EPISODES, LAST_CAPTURE
from chronoloom.plans.warehouse.sql import (
    CHANGES,
    CURRENT_STATE,
    EXTRACT_STATES,
    EXTRACT_TIMES,
    HISTORY_CONTINUOUS,
    HISTORY_LOAD,
    successive_changes_sql,
)

STREAM_WAREHOUSE_REFRESH = HISTORY_LOAD
STREAM_CURRENT_STATE = CURRENT_STATE
STREAM_HISTORY_CONTINUOUS = HISTORY_CONTINUOUS
STREAM_PHONE_HISTORY = PHONE_HISTORY

STREAM_CAPTURED_LOG = f"""
    WITH captured AS (
        SELECT *, taken AS load_dttm, taken AS batch_dttm
        FROM {successive_changes_sql(f"({EXTRACT_STATES})", f"({EXTRACT_TIMES})", "id")})
    {HISTORY_LOAD.replace("cdc_tracking_products", "captured")}"""

STREAM_HOURLY_CHANGE_COUNTS = f"""
    SELECT date_trunc('hour', load_dttm) AS window_start, operation_type, status_nm, count(*) AS n_changes
    FROM {CHANGES} GROUP BY ALL"""

STREAM_STOCK_OUT_ALERTS = f"""
    SELECT id, start_seq, start_dttm, start_dttm + INTERVAL 72 HOUR AS alert_dttm, end_dttm AS cleared_dttm
    FROM {EPISODES} WHERE coalesce(end_dttm, {LAST_CAPTURE}) >= alert_dttm"""

STREAM_ORDER_LEAD_TIME = f"""
    SELECT o.change_seq AS order_seq, o.id, o.load_dttm AS ordered_dttm, min(s.load_dttm) AS in_stock_dttm,
           (epoch_us(min(s.load_dttm)) - epoch_us(o.load_dttm)) // 1000000 AS lead_seconds
    FROM (FROM {CHANGES} WHERE operation_type = 'I') o
    LEFT JOIN (FROM {CHANGES} WHERE operation_type = 'U' AND status_nm = 'in stock') s
           ON s.id = o.id AND s.load_dttm BETWEEN o.load_dttm AND o.load_dttm + INTERVAL 168 HOUR
    GROUP BY o.change_seq, o.id, o.load_dttm"""

STREAM_CONTACT_RESOLUTION = f"""
    SELECT if(src_cd = 'MDMP', c.counterparty_rk, uniq_counterparty_rk) AS mdm_customer_rk, c.counterparty_rk, src_cd,
           contact_type_cd, contact_desc, effective_from_date, effective_to_date
    FROM counterparty_contact c
    LEFT JOIN (SELECT DISTINCT counterparty_rk, uniq_counterparty_rk FROM {CURRENT_BRIDGE}
               WHERE uniq_counterparty_rk IS NOT NULL) b
           ON b.counterparty_rk = if({IS_LOCAL}, c.counterparty_rk, NULL)"""

STREAM_ACCOUNT_INGEST = (
    f"SELECT DISTINCT * EXCLUDE (line_id) FROM {accepted_rows_sql('bank_account')}"
)
