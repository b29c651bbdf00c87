"""The daily account pipeline: merge landing lines into the model, run quality checks and publish the accounts table."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame

from chronoloom.plans.accounts.model import AccountModel
from chronoloom.plans.accounts.reports import publish_account_table
from chronoloom.plans.quality import technical
from chronoloom.plans.quality.accounts import count_account_violations
from chronoloom.scratch import scratch_scope
from chronoloom.session import report, run_concurrently
from chronoloom.sources.schemas import (
    ACCOUNT_MODEL_SCHEMAS,
    ACCOUNTS_TABLE,
    HOLDINGS_TABLE,
)
from chronoloom.sources.tables import publish


def refresh_accounts(lines: DataFrame, location: str, day: date) -> DataFrame:
    """Merge `lines` into the model at `location`, run quality checks, and overwrite and return `account_table` for `day`.

    The checks overwrite the tables under `findings/` and do not filter out any rows.
    """
    model = AccountModel(lines.sparkSession, location)
    with scratch_scope(model.spark):
        report("lines merged", model.merge_lines(lines))
    tasks = {
        name: partial(publish, findings, f"{location}/findings/{name}")
        for name, findings in _run_quality_checks(model).items()
    }
    tasks["accounts"] = partial(
        publish_account_table, model, day, f"{location}/account_table"
    )
    return run_concurrently(model.spark, tasks)["accounts"]


def _run_quality_checks(model: AccountModel) -> dict[str, DataFrame]:
    read_table = cache(model.read)
    model_foreign_keys = [
        key for key in technical.FOREIGN_KEYS if key.table in ACCOUNT_MODEL_SCHEMAS
    ]
    return {
        "required": technical.find_account_model_nulls(read_table),
        "unique": technical.find_duplicate_versions(read_table),
        "references": technical.find_foreign_key_violations(
            read_table, model_foreign_keys
        ),
        "intervals": technical.find_invalid_periods(read_table),
        "business": count_account_violations(
            read_table(ACCOUNTS_TABLE), read_table(HOLDINGS_TABLE)
        ),
    }
