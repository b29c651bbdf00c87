"""Account reports. `accounts` contains account versions, and `holdings` the versioned holder-to-account links."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions.times import start_of_day
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM, is_valid_on
from chronoloom.operators.aggregates import max_row_per_key, top_n_with_ties
from chronoloom.operators.joins import lookup_join, union_all
from chronoloom.operators.periods import merge_periods, overlap_join
from chronoloom.operators.versions import PRECEDENCE_COLS
from chronoloom.plans.accounts.model import (
    ACCOUNT_COL,
    BALANCE_ACCOUNT_COL,
    CURRENCY_COL,
    DIVISION_COL,
    HOLDER_COL,
    STATUS_COL,
    AccountModel,
    is_open,
)
from chronoloom.sources.schemas import ACCOUNTS_TABLE, HOLDINGS_TABLE, PARTIES_TABLE
from chronoloom.sources.tables import publish

_CHART_OF_ACCOUNTS_COLUMNS = [
    "dict_balance_account_1_cd",
    "dict_balance_account_name",
    "dict_balance_account_sign",
]


def get_holders_as_of(holdings: DataFrame, day: date) -> DataFrame:
    return holdings.where(is_valid_on(day)).select(ACCOUNT_COL, HOLDER_COL).distinct()


def publish_account_table(model: AccountModel, day: date, target: str) -> DataFrame:
    """Overwrite the table at `target` with one row per account and holder as of `day`, enriched with code descriptions.

    Lookups are left joins, so a missing holder or dictionary entry yields nulls and never drops the account.
    """
    codes = model.on_day("dict_account_code", day)

    def get_code_names(dictionary_name: str, code_col: str) -> DataFrame:
        entries = codes.where(F.col("dict_nm") == dictionary_name)
        return entries.select(
            F.col("dict_cd").alias(code_col),
            F.col("dict_name").alias(f"{dictionary_name}_name"),
        )

    party_type_keys = ["counterparty_type_cd", "src_cd"]
    party_types = model.on_day("dict_counterparty_type", day).select(
        *party_type_keys, "counterparty_type_desc"
    )
    parties = lookup_join(
        model.on_day(PARTIES_TABLE, day), party_types, party_type_keys
    )
    lookups = {
        STATUS_COL: get_code_names("status", STATUS_COL),
        CURRENCY_COL: get_code_names("currency", CURRENCY_COL),
        BALANCE_ACCOUNT_COL: model.on_day("dict_balance_account", day).select(
            BALANCE_ACCOUNT_COL, *_CHART_OF_ACCOUNTS_COLUMNS
        ),
        DIVISION_COL: model.on_day("dict_bank_division", day).select(
            DIVISION_COL, "dict_bank_division_name"
        ),
        ACCOUNT_COL: get_holders_as_of(model.read(HOLDINGS_TABLE), day),
        HOLDER_COL: parties.select(
            HOLDER_COL, "counterparty_name", "counterparty_type_desc"
        ),
    }
    accounts = model.on_day(ACCOUNTS_TABLE, day)
    for join_key, lookup_df in lookups.items():
        accounts = lookup_join(accounts, lookup_df, [join_key])
    columns = [
        *(ACCOUNT_COL, HOLDER_COL, "counterparty_name", "counterparty_type_desc"),
        *(
            "account_type",
            "account_open_date",
            "account_close_date",
            "status_name",
            "currency_name",
        ),
        *(*_CHART_OF_ACCOUNTS_COLUMNS, "dict_bank_division_name"),
    ]
    return publish(accounts.select(columns), target)


def build_owner_periods(accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the periods in which an account version overlaps a holder link."""
    versions = accounts.select(
        ACCOUNT_COL, EFFECTIVE_FROM, EFFECTIVE_TO, STATUS_COL, DIVISION_COL
    ).distinct()
    links = holdings.select(
        ACCOUNT_COL, EFFECTIVE_FROM, EFFECTIVE_TO, HOLDER_COL
    ).distinct()
    overlaps = overlap_join(versions, links, [ACCOUNT_COL]).select(
        ACCOUNT_COL, HOLDER_COL, EFFECTIVE_FROM, EFFECTIVE_TO, STATUS_COL, DIVISION_COL
    )
    return overlaps.distinct().withColumnsRenamed(
        {EFFECTIVE_FROM: "period_from", EFFECTIVE_TO: "period_to"}
    )


def count_month_end_open_accounts(accounts: DataFrame, day: date) -> DataFrame:
    """Count open accounts by branch and currency at every month end before the month of `day`.

    Counts are a running sum of deltas: +1 in the month an open period starts and -1 in the month it ends, so the
    cost does not grow with how long accounts stay open.
    """
    group_cols = [DIVISION_COL, CURRENCY_COL]
    current_month = F.lit(day.replace(day=1))
    # A version is valid at each month end from its start month (inclusive) to its end month (exclusive).
    open_periods = accounts.where(is_open()).select(
        ACCOUNT_COL,
        *group_cols,
        F.trunc(EFFECTIVE_FROM, "month").alias(EFFECTIVE_FROM),
        F.least(F.trunc(EFFECTIVE_TO, "month"), current_month).alias(EFFECTIVE_TO),
    )
    deltas = F.array(
        F.struct(F.col(EFFECTIVE_FROM).alias("month"), F.lit(1).alias("move")),
        F.struct(F.col(EFFECTIVE_TO).alias("month"), F.lit(-1).alias("move")),
    )
    month_window = Window.partitionBy(*group_cols).orderBy("month")
    return (
        merge_periods(open_periods, [ACCOUNT_COL, *group_cols])
        .select(*group_cols, F.inline(deltas))
        .groupBy(*group_cols, "month")
        .agg(F.sum("move").alias("move"))
        .withColumns(
            {
                "open_accounts": F.sum("move").over(month_window),
                "next_move": F.lead("month").over(month_window),
            }
        )
        .where(F.col("open_accounts") > 0)
        .withColumn(
            "later",
            F.explode(
                F.sequence(
                    F.lit(0), F.months_between("next_move", "month").cast("int") - 1
                )
            ),
        )
        .select(
            F.last_day(F.add_months("month", "later")).alias("month_end"),
            *group_cols,
            "open_accounts",
            F.when(F.col("later") == 0, F.col("move"))
            .otherwise(0)
            .alias("change_from_previous"),
        )
    )


def build_portfolio_rollup(model: AccountModel, day: date) -> DataFrame:
    """Roll up open account and distinct holder counts by chart of accounts and currency, with subtotals."""
    rollup_cols = ["balance_1_cd", "balance_2_cd", "currency_cd"]
    chart_of_accounts = model.on_day("dict_balance_account", day).select(
        BALANCE_ACCOUNT_COL, "dict_balance_account_1_cd"
    )
    accounts = (
        lookup_join(
            model.on_day(ACCOUNTS_TABLE, day).where(is_open()),
            chart_of_accounts,
            [BALANCE_ACCOUNT_COL],
        )
        .select(
            ACCOUNT_COL,
            F.coalesce("dict_balance_account_1_cd", F.lit("unknown")),
            BALANCE_ACCOUNT_COL,
            CURRENCY_COL,
        )
        .toDF(ACCOUNT_COL, *rollup_cols)
    )
    counts = accounts.groupBy(*rollup_cols).agg(F.count("*").alias("n_accounts"))
    holders = (
        lookup_join(
            accounts,
            get_holders_as_of(model.read(HOLDINGS_TABLE), day),
            [ACCOUNT_COL],
            "inner",
        )
        .drop(ACCOUNT_COL)
        .distinct()
    )
    return (
        union_all([counts, holders])
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_accounts").alias("n_accounts"),
            F.count_distinct(HOLDER_COL).alias("n_holders"),
        )
        .select("depth", *rollup_cols, "n_accounts", "n_holders")
    )


def summarize_cohort_closures(accounts: DataFrame, day: date) -> DataFrame:
    """Return closure counts and time to closure as of `day`, by opening quarter and account type."""
    open_date = F.col("account_open_date")
    close_date = F.col("account_close_date")
    days_to_close = F.when(
        close_date.between(open_date, day), F.datediff(close_date, open_date)
    )
    return (
        max_row_per_key(accounts, [ACCOUNT_COL], PRECEDENCE_COLS)
        .groupBy(F.trunc(open_date, "quarter").alias("cohort_start"), "account_type")
        .agg(
            F.count("*").alias("n_accounts"),
            F.count(days_to_close).alias("n_closed"),
            *(
                F.count_if(days_to_close <= days).alias(f"closed_{days}")
                for days in (90, 365)
            ),
            # The median's aggregation buffer holds one counter per distinct duration, not one value per account.
            F.median(days_to_close).alias("median_life_days"),
        )
    )


def find_restatements(accounts: DataFrame, reporting_day: date) -> DataFrame:
    """Return accounts whose status or branch as of `reporting_day` differs from what was known by the end of that day.

    End dates are ignored because later loads overwrite them.
    """
    version = F.struct(
        *PRECEDENCE_COLS,
        *(
            name
            for name in accounts.columns
            if name not in [ACCOUNT_COL, *PRECEDENCE_COLS]
        ),
    )
    is_known_by_cutoff = F.col("processed_dttm") < start_of_day(
        F.lit(reporting_day + timedelta(days=1))
    )
    reported = F.col("reported")
    restated = F.col("restated")

    def build_comparison_cols(code_col: str, suffix: str) -> list[Column]:
        return [
            reported[code_col].alias(f"reported_{suffix}"),
            restated[code_col].alias(f"restated_{suffix}"),
        ]

    has_changed = (reported[STATUS_COL] != restated[STATUS_COL]) | (
        reported[DIVISION_COL] != restated[DIVISION_COL]
    )
    return (
        accounts.where(F.col(EFFECTIVE_FROM) <= reporting_day)
        .groupBy(ACCOUNT_COL)
        .agg(
            F.max(F.when(is_known_by_cutoff, version)).alias("reported"),
            F.max(version).alias("restated"),
        )
        .select(
            ACCOUNT_COL,
            F.when(reported.isNull(), "late_entry")
            .when(has_changed, "changed")
            .alias("reason"),
            *build_comparison_cols(STATUS_COL, "status_cd"),
            *build_comparison_cols(DIVISION_COL, "division_cd"),
            "restated.user_nm",
            "restated.processed_dttm",
        )
        .where(F.col("reason").isNotNull())
    )


def rank_top_holders(
    accounts: DataFrame, holdings: DataFrame, day: date, top_n: int = 3
) -> DataFrame:
    """Return the top parties by open account count in each branch, with their share of the branch's open accounts."""
    open_accounts = (
        accounts.where(is_valid_on(day) & is_open())
        .select(ACCOUNT_COL, DIVISION_COL)
        .distinct()
    )
    account_holders = lookup_join(
        open_accounts, get_holders_as_of(holdings, day), [ACCOUNT_COL], "inner"
    )
    counts = account_holders.groupBy(DIVISION_COL, HOLDER_COL).agg(
        F.count("*").alias("n_accounts")
    )
    totals = open_accounts.groupBy(DIVISION_COL).agg(F.count("*").alias("total"))
    top_holders = lookup_join(
        top_n_with_ties(counts, [DIVISION_COL], "n_accounts", top_n, "holder_rank"),
        totals,
        [DIVISION_COL],
    )
    return top_holders.withColumn(
        "division_share", F.col("n_accounts") / F.col("total")
    ).drop("total")
