"""DuckDB reference queries for the product reports."""

from chronoloom.plans.warehouse.sql import CHANGES, IN_ORDER, calendar_attributes_sql

LAST_CAPTURE = "(SELECT max(load_dttm) FROM cdc_tracking_products)"
DAYS = """(
    SELECT unnest(generate_series(min(load_dttm)::DATE, max(load_dttm)::DATE, INTERVAL 1 DAY))::DATE AS date_actual
    FROM cdc_tracking_products)"""
DAILY_STATES = f"""(
    SELECT * FROM (SELECT *, lead(load_dttm) OVER ({IN_ORDER}) AS next_dttm FROM {CHANGES})
    JOIN {DAYS} ON load_dttm::DATE <= date_actual AND coalesce(next_dttm::DATE, DATE '9999-12-31') > date_actual)"""
_STATE = "if(operation_type = 'D', '(deleted)', coalesce(status_nm, '(none)'))"

CALENDAR_CONTINUOUS = f"""
    SELECT {calendar_attributes_sql("date_actual")},
           date_actual IN (SELECT load_dttm::DATE FROM cdc_tracking_products) AS has_changes
    FROM {DAYS}"""

DAILY_STATUS_STOCK = f"""
    SELECT date_actual, status_nm, count(*) AS n_products,
           count(*) / sum(count(*)) OVER (PARTITION BY date_actual) AS day_share, isodow(date_actual) > 5 AS is_holiday
    FROM {DAILY_STATES} WHERE operation_type <> 'D' GROUP BY date_actual, status_nm"""

WEEKLY_ACTIVITY_MART = f"""
    SELECT date_trunc('week', load_dttm)::DATE AS week_start, isodow(load_dttm) > 5 AS is_holiday,
           count(*) FILTER (operation_type = 'I') AS n_inserts, count(*) FILTER (operation_type = 'U') AS n_updates,
           count(*) FILTER (operation_type = 'D') AS n_deletes,
           count(*) FILTER (operation_type = 'U' AND status_nm = 'out of stock') AS n_out_of_stock,
           count(*) FILTER (operation_type = 'U' AND status_nm = 'stopped') AS n_stopped,
           count(DISTINCT id) AS n_products, count(DISTINCT load_dttm::DATE) AS active_days,
           count(*) / count(DISTINCT load_dttm::DATE) AS changes_per_day
    FROM {CHANGES} GROUP BY ALL"""

STATUS_TRANSITIONS = f"""
    SELECT from_state, to_state, count(*) AS n_transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS from_share,
           avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
    FROM (SELECT {_STATE} AS from_state, lead({_STATE}) OVER w AS to_state,
                 (epoch_us(lead(load_dttm) OVER w) - epoch_us(load_dttm)) / 1e6 AS seconds
          FROM {CHANGES} WINDOW w AS ({IN_ORDER}))
    WHERE to_state IS NOT NULL GROUP BY from_state, to_state"""

EPISODES = f"""(
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY run) AS episode_no, arg_min(change_seq, place) AS start_seq,
           min(load_dttm) AS start_dttm, last(next_dttm ORDER BY place) AS end_dttm,
           last(next_state ORDER BY place) AS ended_by, count(*) AS n_changes
    FROM (SELECT *, place - row_number() OVER ({IN_ORDER}) AS run
          FROM (SELECT *, row_number() OVER w AS place, lead(load_dttm) OVER w AS next_dttm,
                       lead({_STATE}) OVER w AS next_state
                FROM {CHANGES} WINDOW w AS ({IN_ORDER}))
          WHERE status_nm = 'out of stock' AND operation_type <> 'D')
    GROUP BY id, run)"""

STOCK_OUT_EPISODES = f"""
    SELECT * EXCLUDE (start_seq),
           (epoch_us(coalesce(end_dttm, {LAST_CAPTURE})) - epoch_us(start_dttm)) // 1000000 AS duration_seconds
    FROM {EPISODES}"""

PRODUCT_LIFECYCLE = f"""
    SELECT id, life_no, min(load_dttm) AS start_dttm, max(load_dttm) AS last_dttm, count(*) AS n_changes,
           min(load_dttm) FILTER (operation_type <> 'D' AND status_nm = 'in stock') AS first_in_stock_dttm,
           min(load_dttm) FILTER (operation_type <> 'D' AND status_nm = 'reserved') AS first_reserved_dttm,
           min(load_dttm) FILTER (operation_type <> 'D' AND status_nm = 'stopped') AS first_stopped_dttm,
           last(status_nm ORDER BY load_dttm, change_seq) AS last_status,
           CASE WHEN last(operation_type ORDER BY load_dttm, change_seq) = 'D' THEN 'deleted'
                WHEN life_no < max(life_no) OVER (PARTITION BY id) THEN 'replaced' ELSE 'live' END AS outcome
    FROM (SELECT *, count(*) FILTER (begins) OVER ({IN_ORDER}) AS life_no
          FROM (SELECT *, operation_type = 'I' OR lag(operation_type, 1, 'D') OVER ({IN_ORDER}) = 'D' AS begins
                FROM {CHANGES}))
    GROUP BY id, life_no"""

LATE_CHANGES_REPORT = f"""
    SELECT batch_dttm, count(*) AS n_changes, count(*) FILTER (lag_us > 86400e6) AS n_late,
           count(*) FILTER (later_run < batch_dttm) AS n_out_of_order,
           floor(max(lag_us) / 3600e6)::BIGINT AS max_lag_hours,
           round_even(1000 * n_late / n_changes, 0)::INT AS late_per_mille
    FROM (SELECT *, epoch_us(batch_dttm) - epoch_us(load_dttm) AS lag_us,
                 min(batch_dttm) OVER ({IN_ORDER} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_run
          FROM {CHANGES})
    GROUP BY batch_dttm"""
