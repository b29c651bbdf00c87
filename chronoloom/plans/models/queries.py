"""Entry points that train and apply each model on a directory of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronoloom.plans.models import accounts, contacts, products
from chronoloom.plans.warehouse.log import read_log
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import ACCOUNTS_TABLE, CONTACTS_TABLE


def status_forecast(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Forecast the expected number of current products in each state, for each day up to `days` ahead."""
    return products.forecast_status_distribution(read_log(spark, data_dir), days)


def stock_out_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2025, 1, 25),
    training_weeks: int = products.TRAINING_WEEKS,
) -> DataFrame:
    """Predict the probability that each available product is reported out of stock within seven days of the cut-off.

    The model is trained on the `training_weeks` before the cut-off.
    """
    return products.predict_stock_outs(
        read_log(spark, data_dir), cut_off, training_weeks
    )


def account_closure_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 2, 1),
    training_years: int = accounts.TRAINING_YEARS,
) -> DataFrame:
    """Predict the probability that each open account is closed within a year of the cut-off.

    The model is trained on the `training_years` before the cut-off.
    """
    return accounts.predict_closures(
        read_source(spark, data_dir, ACCOUNTS_TABLE), cut_off, training_years
    )


def contact_quality_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the probability that each newer or unvalidated contact is of good quality."""
    return contacts.predict_contact_quality(
        read_source(spark, data_dir, CONTACTS_TABLE), train_before
    )
