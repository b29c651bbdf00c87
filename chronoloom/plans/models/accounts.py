"""Predict which open accounts will be closed within a year."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.validity import EFFECTIVE_FROM
from chronoloom.operators.classifier import Classifier, cross_features, log_bucket
from chronoloom.operators.versions import PRECEDENCE_COLS
from chronoloom.plans.accounts.model import (
    ACCOUNT_COL,
    BALANCE_ACCOUNT_COL,
    STATUS_COL,
    is_open,
)

TRAINING_YEARS = 3


def build_closure_features(
    accounts: DataFrame, cut_off: date, years_back: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and the `closed` label for accounts open at each `years_back` offset from `cut_off`.

    Close dates, end dates and `deleted_flg` are excluded because later loads overwrite them, leaking future data.
    """
    cut_off_col = F.col("cut_off")
    is_before_cut_off = F.col(EFFECTIVE_FROM) < cut_off_col
    latest_version = F.max(
        F.when(
            is_before_cut_off, F.struct(*PRECEDENCE_COLS, STATUS_COL, "account_type")
        )
    )
    return (
        accounts.withColumn(
            "cut_off",
            F.explode(
                F.array(*(F.add_months(F.lit(cut_off), -12 * n) for n in years_back))
            ),
        )
        .where(F.col(EFFECTIVE_FROM) < F.add_months(cut_off_col, 12))
        .groupBy(ACCOUNT_COL, "cut_off")
        .agg(
            F.bool_and(F.when(is_before_cut_off, is_open())).alias("was_open"),
            F.min(F.when(is_before_cut_off, F.col(BALANCE_ACCOUNT_COL))).alias(
                "balance_cd"
            ),
            latest_version[STATUS_COL].alias(STATUS_COL),
            latest_version["account_type"].alias("account_type"),
            F.datediff(cut_off_col, F.min(EFFECTIVE_FROM)).alias("age_days"),
            F.bool_or(~is_open()).alias("closed"),
        )
        .where("was_open")
    )


def predict_closures(
    accounts: DataFrame, cut_off: date, training_years: int = TRAINING_YEARS
) -> DataFrame:
    """Return the closure probability `p_close` and the actual outcome for each account open at the cut-off.

    The training set consists of the accounts open on the same date in each of the previous `training_years` years.
    """
    balance_group = F.substring("balance_cd", 1, 3)
    features = {
        "balance": "balance_cd",
        "balance_group": balance_group,
        "type": "account_type",
        "status": STATUS_COL,
        "age_in_group": cross_features(
            balance_group, log_bucket(F.floor(F.col("age_days") / 183))
        ),
    }
    train_df, test_df = (
        build_closure_features(accounts, cut_off, years)
        for years in (range(1, training_years + 1), [0])
    )
    scored = Classifier.fit(train_df, features, "closed", shrinkage=5).score(
        test_df, "p_close"
    )
    return scored.select(ACCOUNT_COL, "balance_cd", "closed", "p_close")
