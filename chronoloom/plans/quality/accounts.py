"""Business rule checks on accounts, and the quality gate that blocks invalid accounts from being published."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import true_condition_names
from chronoloom.functions.text import is_full_match
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.checks import find_rule_violations
from chronoloom.operators.joins import (
    flag_matching_keys,
    lookup_join,
    union_all,
    semi_join,
)
from chronoloom.plans.accounts.model import (
    ACCOUNT_COL,
    BALANCE_ACCOUNT_COL,
    CURRENCY_COL,
    DIVISION_COL,
    HOLDER_COL,
    STATUS_COL,
    AccountModel,
)
from chronoloom.scratch import materialize
from chronoloom.session import run_concurrently
from chronoloom.sources.schemas import ACCOUNTS_TABLE, HOLDINGS_TABLE, PARTIES_TABLE
from chronoloom.sources.tables import publish


def parse_account_number_codes() -> dict[str, tuple[Column, Column]]:
    """Map each code embedded in the account number to its column and the substring that must match it."""
    return {
        "balance": (F.col(BALANCE_ACCOUNT_COL), F.substring(ACCOUNT_COL, 1, 5)),
        "currency": (F.col(CURRENCY_COL), F.substring(ACCOUNT_COL, 6, 3)),
        "division": (F.col(DIVISION_COL), F.substring(ACCOUNT_COL, 10, 4)),
    }


def is_valid_account_number() -> Column:
    return is_full_match(ACCOUNT_COL, "[0-9]{20}")


def closed_before_opened() -> Column:
    return F.col("account_close_date") < F.col("account_open_date")


def count_account_violations(accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    """Count the distinct versions or holder links that violate each rule, per account."""
    version_rules = {
        "closed_before_opened": closed_before_opened(),
        "bad_number": ~is_valid_account_number(),
        **{
            f"{name}_mismatch": is_valid_account_number() & (code != digits)
            for name, (code, digits) in parse_account_number_codes().items()
        },
    }
    link_rules = {
        "link_before_opening": F.col(EFFECTIVE_FROM) < F.col("opened"),
        "link_after_closing": F.col(EFFECTIVE_FROM) > F.col("closed"),
    }
    account_dates = accounts.groupBy(ACCOUNT_COL).agg(
        F.min("account_open_date").alias("opened"),
        F.min("account_close_date").alias("closed"),
    )
    links = lookup_join(holdings, account_dates, [ACCOUNT_COL], "inner")
    violation_dfs = [
        find_rule_violations(accounts, version_rules),
        find_rule_violations(links, link_rules),
    ]
    distinct_violations = union_all(
        df.distinct().select("rule", ACCOUNT_COL) for df in violation_dfs
    )
    return distinct_violations.groupBy("rule", ACCOUNT_COL).agg(
        F.count("*").alias("n_rows")
    )


def evaluate_quality_rules(model: AccountModel) -> DataFrame:
    """Return each account's distinct version count and the quality gate rules it fails."""
    versions = model.read(ACCOUNTS_TABLE).distinct()
    for dict_name, code_col in {"status": STATUS_COL, "currency": CURRENCY_COL}.items():
        valid_codes = model.read("dict_account_code").where(
            F.col("dict_nm") == dict_name
        )
        versions = flag_matching_keys(
            versions,
            valid_codes.withColumnRenamed("dict_cd", code_col),
            [code_col],
            f"known_{dict_name}",
        )
    accounts = versions.groupBy(ACCOUNT_COL).agg(
        F.count("*").alias("n_versions"),
        F.size(F.collect_set(EFFECTIVE_FROM)).alias("n_start_dates"),
        F.bool_or(
            (F.col(EFFECTIVE_TO) < F.col(EFFECTIVE_FROM)) | closed_before_opened()
        ).alias("bad_dates"),
        F.bool_and(F.col("known_status") & F.col("known_currency")).alias(
            "known_codes"
        ),
    )
    valid_holdings = semi_join(
        model.read(HOLDINGS_TABLE), model.read(PARTIES_TABLE), [HOLDER_COL]
    )
    rules = {
        "number": ~is_valid_account_number(),
        "dates": F.col("bad_dates"),
        "unique": F.col("n_start_dates") < F.col("n_versions"),
        "codes": ~F.col("known_codes"),
        "holder": ~F.col("is_held"),
    }
    return (
        flag_matching_keys(accounts, valid_holdings, [ACCOUNT_COL], "is_held")
        .select(
            ACCOUNT_COL,
            "n_versions",
            F.array_join(true_condition_names(rules), ",").alias("failed_rules"),
        )
        .withColumn("published", F.col("failed_rules") == "")
    )


def run_quality_gate(model: AccountModel, location: str) -> DataFrame:
    """Overwrite `published`, `quarantine` and `rule_counts` under `location` and return the validation results."""
    validation_results = materialize(evaluate_quality_rules(model))
    failed_accounts = validation_results.where(~F.col("published")).select(
        ACCOUNT_COL, "failed_rules"
    )
    versions = model.read(ACCOUNTS_TABLE).distinct()
    rule_failures = failed_accounts.select(
        F.explode(F.split("failed_rules", ",")).alias("rule")
    )
    outputs = {
        "published": lookup_join(versions, failed_accounts, [ACCOUNT_COL], "left_anti"),
        "quarantine": lookup_join(versions, failed_accounts, [ACCOUNT_COL], "inner"),
        "rule_counts": rule_failures.groupBy("rule").agg(
            F.count("*").alias("n_accounts")
        ),
    }
    run_concurrently(
        model.spark,
        {
            name: partial(publish, df, f"{location}/{name}")
            for name, df in outputs.items()
        },
    )
    return validation_results
