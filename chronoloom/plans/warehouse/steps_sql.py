"""DuckDB reference SQL for the expected results of the history load steps."""

from chronoloom.plans.warehouse.sql import CHANGE_LOG_INGEST, HISTORY_LOAD, LAST_RUN

_VERSIONS = f"SELECT * EXCLUDE (deleted_flg, deleted_dttm) FROM ({HISTORY_LOAD})"

CHANGE_HASHES = f"SELECT change_seq, id, hash FROM ({CHANGE_LOG_INGEST})"
HISTORY_AFTER_CLOSING = f"{_VERSIONS} WHERE valid_from_dttm < {LAST_RUN}"
OPENED_VERSIONS = f"{_VERSIONS} WHERE valid_from_dttm = {LAST_RUN}"

TOMBSTONE_MARKS = """
    SELECT change_seq, id, operation_type, if(operation_type = 'D', 'Y', 'N') AS deleted_flg,
           if(operation_type = 'D', update_dttm, NULL) AS deleted_dttm
    FROM cdc_tracking_products"""
