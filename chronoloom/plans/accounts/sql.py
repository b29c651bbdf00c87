"""DuckDB reference SQL for the account queries."""

from chronoloom.plans.phones.sql import IS_CURRENT
from chronoloom.sources.schemas import (
    ACCOUNT_MODEL_SCHEMAS,
    BIGINT,
    BUSINESS_KEYS,
    DATE,
    BOOLEAN,
    STRING,
    TIMESTAMP_NTZ,
)

_SQL_TYPES = {
    BIGINT: "BIGINT",
    DATE: "DATE",
    TIMESTAMP_NTZ: "TIMESTAMP",
    BOOLEAN: "BOOLEAN",
    STRING: "VARCHAR",
}
_IS_VALID_DATE = "(length({0}) = 10 AND try_cast({0} AS DATE)::VARCHAR = {0})"
FORMAT_CHECKS = {
    BIGINT: "regexp_full_match({0}, '[0-9]{{1,18}}')",
    DATE: _IS_VALID_DATE,
    TIMESTAMP_NTZ: _IS_VALID_DATE
    + " OR (length({0}) = 19 AND try_cast({0} AS TIMESTAMP)::VARCHAR = {0})",
    BOOLEAN: "{0} IN ('true', 'false')",
    STRING: "true",
}


def _validation_sql(table: str) -> str:
    fields = [
        (f"parts[{position}]", field)
        for position, field in enumerate(ACCOUNT_MODEL_SCHEMAS[table], 1)
    ]
    required_cases = [
        f"WHEN {raw_value} = '' THEN ['required', '{field.name}']"
        for raw_value, field in fields
        if not field.nullable
    ]
    format_cases = [
        f"WHEN {raw_value} <> '' AND ({FORMAT_CHECKS[field.dataType].format(raw_value)}) IS NOT TRUE "
        f"THEN ['bad_value', '{field.name}']"
        for raw_value, field in fields
    ]
    return f"""
        CASE WHEN len(parts) IS DISTINCT FROM {len(fields)} THEN ['field_count'] {" ".join(required_cases + format_cases)}
             ELSE ['loaded'] END"""


_VALIDATION_CASES = " ".join(
    f"WHEN '{table}' THEN {_validation_sql(table)}" for table in ACCOUNT_MODEL_SCHEMAS
)
_VALIDATED_LINES = f"""(
    SELECT *, CASE target_table {_VALIDATION_CASES} ELSE ['unknown_table'] END AS judgement
    FROM (SELECT *, string_split(line_text, '|') AS parts FROM landing_lines))"""


def accepted_rows_sql(table: str) -> str:
    select_list = ", ".join(
        f"try_cast(nullif(parts[{position}], '') AS {_SQL_TYPES[field.dataType]}) AS {field.name}"
        for position, field in enumerate(ACCOUNT_MODEL_SCHEMAS[table], 1)
    )
    return f"(SELECT {select_list}, line_id FROM {_VALIDATED_LINES} WHERE target_table = '{table}' AND judgement[1] = 'loaded')"


def upsert_sql(table: str) -> str:
    version_keys = ", ".join([*BUSINESS_KEYS[table], "effective_from_date"])
    return f"""
        WITH deciding AS (
            SELECT * EXCLUDE (line_id) FROM {accepted_rows_sql(table)}
            QUALIFY line_id = max(line_id) OVER (PARTITION BY {version_keys}))
        SELECT * FROM {table} ANTI JOIN deciding USING ({version_keys}) UNION ALL FROM deciding"""


def deduplicated_rows_sql(
    table: str, where: str = IS_CURRENT, also_by: str = ""
) -> str:
    order_by = ", ".join(
        f"{name} DESC"
        for name in [
            "effective_from_date",
            "processed_dttm",
            *ACCOUNT_MODEL_SCHEMAS[table].names,
        ]
    )
    keys = ", ".join(filter(None, [*BUSINESS_KEYS[table], also_by]))
    return f"(FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


CURRENT_HOLDERS = f"(SELECT DISTINCT account_num, counterparty_rk FROM counterparty_x_account WHERE {IS_CURRENT})"

ACCOUNT_MODEL_LOAD = f"SELECT line_id, target_table, judgement[1] AS verdict, judgement[2] AS bad_column FROM {_VALIDATED_LINES}"

DICTIONARY_LOAD = upsert_sql("dict_bank_division")

ACCOUNT_VERSIONS_MERGE = f"""
    SELECT * EXCLUDE (touched, next_start) REPLACE (
        if(touched, coalesce(next_start, DATE '2999-12-31'), effective_to_date) AS effective_to_date,
        if(touched, next_start IS NOT NULL, deleted_flg) AS deleted_flg)
    FROM (SELECT *, account_num IN (SELECT account_num FROM {accepted_rows_sql("bank_account")}) AS touched,
                 min(effective_from_date) OVER (PARTITION BY account_num ORDER BY effective_from_date
                                                GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_start
          FROM ({upsert_sql("bank_account")}))"""

ACCOUNT_TABLE = f"""
    SELECT a.account_num, h.counterparty_rk, p.counterparty_name, t.counterparty_type_desc, a.account_type,
           a.account_open_date, a.account_close_date, s.dict_name AS status_name, c.dict_name AS currency_name,
           b.dict_balance_account_1_cd, b.dict_balance_account_name, b.dict_balance_account_sign,
           d.dict_bank_division_name
    FROM {deduplicated_rows_sql("bank_account")} a
    LEFT JOIN {CURRENT_HOLDERS} h ON h.account_num = a.account_num
    LEFT JOIN {deduplicated_rows_sql("counterparty")} p ON p.counterparty_rk = h.counterparty_rk
    LEFT JOIN {deduplicated_rows_sql("dict_counterparty_type")} t
           ON t.counterparty_type_cd = p.counterparty_type_cd AND t.src_cd = p.src_cd
    LEFT JOIN {deduplicated_rows_sql("dict_account_code")} s ON s.dict_nm = 'status' AND s.dict_cd = a.dict_status_cd
    LEFT JOIN {deduplicated_rows_sql("dict_account_code")} c ON c.dict_nm = 'currency' AND c.dict_cd = a.dict_currency_cd
    LEFT JOIN {deduplicated_rows_sql("dict_balance_account")} b ON b.dict_balance_account_2_cd = a.dict_balance_account_2_cd
    LEFT JOIN {deduplicated_rows_sql("dict_bank_division")} d ON d.dict_bank_division_cd = a.dict_bank_division_cd"""


def _loaded_table_cte(table: str) -> str:
    keys = ", ".join(BUSINESS_KEYS[table])
    version_keys = [*BUSINESS_KEYS[table], "effective_from_date"]
    join_condition = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM d.{name}" for name in version_keys
    )
    needs_end_dating = (
        f"{keys} IN (SELECT {keys} FROM deciding)"
        if table in ("counterparty", "bank_account")
        else "false"
    )
    return f"""{table} AS MATERIALIZED (
        WITH deciding AS (
            SELECT a.* EXCLUDE (line_id) FROM {accepted_rows_sql(table)} a JOIN landing_lines l ON l.line_id = a.line_id
            QUALIFY row_number() OVER (PARTITION BY {keys}, effective_from_date
                                       ORDER BY received_date DESC, l.line_id DESC) = 1)
        SELECT * REPLACE (if(
            {needs_end_dating} AND effective_from_date IS NOT NULL,
            coalesce(min(effective_from_date) OVER later, DATE '2999-12-31'), effective_to_date) AS effective_to_date)
        FROM (SELECT * FROM main.{table} s ANTI JOIN deciding d ON {join_condition} UNION ALL FROM deciding)
        WINDOW later AS (PARTITION BY {keys} ORDER BY effective_from_date
                         GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))"""


LANDING_TO_ACCOUNTS = f"""
    WITH {", ".join(map(_loaded_table_cte, ACCOUNT_MODEL_SCHEMAS))} {ACCOUNT_TABLE.replace("2025-02-01", "2025-02-05")}"""

ACCOUNT_OWNER_HISTORY = """
    SELECT DISTINCT account_num, counterparty_rk, greatest(a.effective_from_date, h.effective_from_date) AS period_from,
           least(a.effective_to_date, h.effective_to_date) AS period_to, dict_status_cd, dict_bank_division_cd
    FROM bank_account a JOIN counterparty_x_account h USING (account_num) WHERE period_from < period_to"""

ACCOUNT_MONTH_END_STOCK = """
    WITH months AS (
        SELECT last_day(unnest(generate_series(
            date_trunc('month', min(effective_from_date)), DATE '2025-01-01', INTERVAL 1 MONTH))) AS month_end
        FROM bank_account),
    stock AS (
        SELECT month_end, dict_bank_division_cd, dict_currency_cd, count(DISTINCT account_num) AS open_accounts
        FROM bank_account JOIN months ON effective_from_date <= month_end AND month_end < effective_to_date
        WHERE dict_status_cd <> 'CLS' GROUP BY ALL)
    SELECT s.*, s.open_accounts - coalesce(p.open_accounts, 0) AS change_from_previous
    FROM stock s LEFT JOIN stock p
      ON p.dict_bank_division_cd = s.dict_bank_division_cd AND p.dict_currency_cd = s.dict_currency_cd
     AND last_day(p.month_end + 1) = s.month_end"""

ACCOUNT_PORTFOLIO_ROLLUP = f"""
    SELECT (3 - grouping(balance_1_cd) - grouping(balance_2_cd) - grouping(currency_cd))::INT AS depth,
           balance_1_cd, balance_2_cd, currency_cd,
           count(DISTINCT account_num) AS n_accounts, count(DISTINCT counterparty_rk) AS n_holders
    FROM (SELECT account_num, counterparty_rk, coalesce(dict_balance_account_1_cd, 'unknown') AS balance_1_cd,
                 dict_balance_account_2_cd AS balance_2_cd, dict_currency_cd AS currency_cd
          FROM {deduplicated_rows_sql("bank_account")}
          LEFT JOIN {deduplicated_rows_sql("dict_balance_account")} USING (dict_balance_account_2_cd)
          LEFT JOIN {CURRENT_HOLDERS} USING (account_num)
          WHERE dict_status_cd <> 'CLS')
    GROUP BY ROLLUP (balance_1_cd, balance_2_cd, currency_cd) HAVING n_accounts > 0"""

ACCOUNT_COHORT_CLOSURES = f"""
    SELECT date_trunc('quarter', account_open_date)::DATE AS cohort_start, account_type, count(*) AS n_accounts,
           count(life) AS n_closed, count(*) FILTER (life <= 90) AS closed_90,
           count(*) FILTER (life <= 365) AS closed_365, median(life) AS median_life_days
    FROM (SELECT *, if(account_close_date BETWEEN account_open_date AND DATE '2025-02-01',
                       account_close_date - account_open_date, NULL) AS life
          FROM {deduplicated_rows_sql("bank_account", "true")})
    GROUP BY ALL"""

_STARTED_BY_REPORT_DATE = "effective_from_date <= DATE '2023-12-31'"
_KNOWN_BY_REPORT_DATE = (
    f"{_STARTED_BY_REPORT_DATE} AND processed_dttm < TIMESTAMP '2024-01-01'"
)
ACCOUNT_RESTATEMENTS = f"""
    SELECT n.account_num, if(t.account_num IS NULL, 'late_entry', 'changed') AS reason,
           t.dict_status_cd AS reported_status_cd, n.dict_status_cd AS restated_status_cd,
           t.dict_bank_division_cd AS reported_division_cd, n.dict_bank_division_cd AS restated_division_cd,
           n.user_nm, n.processed_dttm
    FROM {deduplicated_rows_sql("bank_account", _STARTED_BY_REPORT_DATE)} n
    LEFT JOIN {deduplicated_rows_sql("bank_account", _KNOWN_BY_REPORT_DATE)} t ON t.account_num = n.account_num
    WHERE t.dict_status_cd IS DISTINCT FROM n.dict_status_cd
       OR t.dict_bank_division_cd IS DISTINCT FROM n.dict_bank_division_cd"""

ACCOUNT_AUDIT_TRAIL = f"""
    WITH attributes AS (
        SELECT account_num, effective_from_date, user_nm, processed_dttm,
               unnest(['account_type', 'dict_status_cd', 'dict_currency_cd', 'dict_balance_account_2_cd',
                       'account_close_date', 'dict_bank_division_cd']) AS column_name,
               unnest([account_type, dict_status_cd, dict_currency_cd, dict_balance_account_2_cd,
                       account_close_date::VARCHAR, dict_bank_division_cd]) AS new_value
        FROM {deduplicated_rows_sql("bank_account", "true", also_by="effective_from_date")})
    SELECT account_num, effective_from_date, column_name, lag(new_value) OVER w AS old_value, new_value,
           user_nm, processed_dttm
    FROM attributes WINDOW w AS (PARTITION BY account_num, column_name ORDER BY effective_from_date)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""

TOP_HOLDERS_PER_DIVISION = f"""
    WITH open_accounts AS (
        SELECT *, count(*) OVER (PARTITION BY dict_bank_division_cd) AS total
        FROM (SELECT DISTINCT account_num, dict_bank_division_cd FROM bank_account
              WHERE {IS_CURRENT} AND dict_status_cd <> 'CLS'))
    SELECT dict_bank_division_cd, counterparty_rk, count(*) AS n_accounts,
           (rank() OVER (PARTITION BY dict_bank_division_cd ORDER BY count(*) DESC))::INT AS holder_rank,
           count(*) / any_value(total) AS division_share
    FROM open_accounts JOIN {CURRENT_HOLDERS} USING (account_num)
    GROUP BY dict_bank_division_cd, counterparty_rk QUALIFY holder_rank <= 3"""
