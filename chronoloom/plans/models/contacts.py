"""Predict which contacts would pass quality validation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import holds
from chronoloom.functions.text import canonical_phone, is_placeholder, is_full_match
from chronoloom.functions.validity import EFFECTIVE_FROM
from chronoloom.operators.classifier import Classifier, cross_features
from chronoloom.plans.phones.contacts import PARTY
from chronoloom.plans.phones.rules import GOOD_QUALITY_CODES

_CONTACT_VALUE = "contact_desc"


def classify_contact_format() -> Column:
    """Return the contact's format: a phone pattern with every digit masked as 9, or a category for other values."""
    value = F.col(_CONTACT_VALUE)
    return (
        F.when(is_placeholder(canonical_phone(value)), "placeholder")
        .when(
            is_full_match(value, r"[0-9 ()+-]{0,24}"),
            F.translate(value, "012345678", "999999999"),
        )
        .when(is_full_match(value, r"[^@\s]+@[^@\s]+"), "address")
        .when(value.rlike("[0-9]{5}"), "phone with a remark")
        .when(value.isNotNull(), "text")
    )


def predict_contact_quality(contacts: DataFrame, train_before: date) -> DataFrame:
    """Train on validated contacts that start before `train_before`, and predict `p_good` for all other distinct contacts."""
    labelled = contacts.distinct().withColumn(
        "is_good", F.col("contact_quality_code").isin(GOOD_QUALITY_CODES)
    )
    is_training_row = F.col("is_good").isNotNull() & holds(
        F.col(EFFECTIVE_FROM) < train_before
    )
    features = {
        "source": "src_cd",
        "trust": "trust_system_flg",
        "channel": cross_features("src_cd", "trust_system_flg"),
        "type": "contact_type_cd",
        "spelling": classify_contact_format(),
    }
    scored = Classifier.fit(labelled.where(is_training_row), features, "is_good").score(
        labelled.where(~is_training_row), "p_good"
    )
    return scored.select(
        PARTY,
        _CONTACT_VALUE,
        "contact_type_cd",
        "src_cd",
        "trust_system_flg",
        EFFECTIVE_FROM,
        "is_good",
        "p_good",
    )
