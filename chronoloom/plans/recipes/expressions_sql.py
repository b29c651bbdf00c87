"""DuckDB reference queries for the expression recipes."""

from chronoloom.plans.warehouse.sql import (
    CONTENT_TEXT,
    calendar_attributes_sql,
    epoch_text,
)

_LAG_HOURS = "(epoch_us(batch_dttm) - epoch_us(load_dttm)) / 3600e6"


def _select_change_columns_sql(columns: str) -> str:
    return f"SELECT change_seq, {columns} FROM cdc_tracking_products"


NULL_FILLED_IMAGES = _select_change_columns_sql(
    "coalesce(status_nm, '#$%^&') AS status_nm, coalesce(update_dttm, TIMESTAMP '1990-01-01') AS update_dttm"
)
CHANGE_LABELS = _select_change_columns_sql(
    "operation_type || ': ' || status_nm AS caption"
)
BINARY_HASHES = _select_change_columns_sql(f"unhex(sha256({CONTENT_TEXT})) AS digest")
UPDATE_EPOCHS = _select_change_columns_sql(
    "epoch_us(update_dttm) / 1e6 AS update_epoch"
)
UPDATE_TIMES_IN_UTC = _select_change_columns_sql("update_dttm AS update_utc")
AGES_AT_RUN_TIME = _select_change_columns_sql(
    "TIMESTAMP '2025-02-01 12:00:00' AS run_dttm, floor(epoch(run_dttm - load_dttm))::BIGINT AS age_seconds"
)
CLOSING_TIMES = _select_change_columns_sql(
    "batch_dttm - INTERVAL 1 SECOND AS closing_dttm"
)
CAPTURE_DATE_KEYS = _select_change_columns_sql(
    "strftime(load_dttm, '%Y%m%d')::INT AS date_key"
)
CAPTURE_WEEKDAYS = _select_change_columns_sql(
    "dayofweek(load_dttm)::INT AS day_of_week"
)
CONVERTED_CHANGES = _select_change_columns_sql(
    f"""
    id::VARCHAR AS id_text, {epoch_text("load_dttm")} AS epoch_text, load_dttm::VARCHAR AS load_text, load_dttm,
    load_dttm::DATE AS load_date, year(load_dttm)::INT AS load_year, round_even({_LAG_HOURS}, 0)::INT AS lag_hours"""
)
DELIVERY_LAGS = _select_change_columns_sql(f"{_LAG_HOURS} AS lag_hours")
ROUNDED_DELIVERY_LAGS = _select_change_columns_sql(
    f"round_even({_LAG_HOURS}, 0)::BIGINT AS lag_hours"
)
COMPLETED_LAG_HOURS = _select_change_columns_sql(
    f"floor({_LAG_HOURS})::BIGINT AS lag_hours"
)

_ENTRY_FORMATS = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y/%m/%d %H:%M:%S']"
LANDED_ENTRY_TIMES = f"""
    SELECT line_id, if(regexp_full_match(entered, '[0-9]{{4}}(.[0-9]{{2}}){{2}}( [0-9]{{2}}(:[0-9]{{2}}){{2}})?'),
                       try_strptime(entered, {_ENTRY_FORMATS}), NULL) AS processed_dttm
    FROM (SELECT line_id, string_split(line_text, '|')[-1] AS entered FROM landing_lines)"""

CREATION_CALENDAR = f"""
    SELECT DISTINCT {calendar_attributes_sql("create_dttm::DATE")}
    FROM cdc_tracking_products WHERE create_dttm IS NOT NULL"""
